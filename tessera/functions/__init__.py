"""Column expressions shared by the jobs: rounding, safe ratios, blank tests, bands."""

from tessera.functions.bands import BAND_LABELS, band_rank, share_band
from tessera.functions.numeric import percent, round2, safe_ratio
from tessera.functions.text import is_blank, non_blank, split_tokens, utc_day, utc_iso

__all__ = [
    "BAND_LABELS", "band_rank", "share_band", "percent", "round2", "safe_ratio",
    "is_blank", "non_blank", "split_tokens", "utc_day", "utc_iso",
]
