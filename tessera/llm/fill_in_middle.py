"""Rearrange documents so that a model learns to fill in a missing middle.

Each text is cut twice at random boundaries of its units (characters or words) and put together
as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), with a mark before each
part; some texts stay ``plain``. What happens to a text depends only on its id and the seed.

Cuts are counted in units, but texts are cut in bytes. Where units begin is kept in an index of
line segments: each predicts the offset of a boundary from its number and misses none by more
than 127 bytes, so one signed byte per boundary holds what is needed to correct it exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import NON_SPACE, utf8, with_text_columns, words

FURTHEST_MISS = 127


class RankIndex:
    """The offsets of numbered boundaries as line segments and a small correction for each."""

    def __init__(self, offsets: np.ndarray, longest: int = 4096):
        """Fit segments to rising ``offsets``: the longest first, halved where they miss by too much."""
        self.missed = np.zeros(len(offsets), np.int8)
        segments, starts, size = [], np.arange(0, len(offsets), longest), longest
        while len(starts):
            counts = np.minimum(starts + size, len(offsets)) - starts
            first = offsets[starts]
            slopes = (offsets[starts + counts - 1] - first) / np.maximum(counts - 1, 1)
            before = np.cumsum(counts) - counts
            steps = np.arange(counts.sum()) - np.repeat(before, counts)
            missed = offsets[np.repeat(starts, counts) + steps] - np.repeat(first, counts) - np.rint(np.repeat(slopes, counts) * steps).astype(np.int64)
            fits = np.maximum.reduceat(np.abs(missed), before) <= FURTHEST_MISS
            segments.append((starts[fits], first[fits], slopes[fits]))
            chosen = np.repeat(fits, counts)
            self.missed[(np.repeat(starts, counts) + steps)[chosen]] = missed[chosen]
            size //= 2
            halves = starts[~fits]
            starts = np.concatenate((halves, halves + size))
            starts = starts[starts < len(offsets)]
        self.starts, self.first, self.slopes = (np.concatenate([s[i] for s in segments]) if segments else np.zeros(0) for i in range(3))
        order = np.argsort(self.starts)
        self.starts, self.first, self.slopes = self.starts[order], self.first[order], self.slopes[order]

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries with these numbers."""
        at = np.searchsorted(self.starts, ranks, "right") - 1
        return self.first[at] + np.rint(self.slopes[at] * (ranks - self.starts[at])).astype(np.int64) + self.missed[ranks]


def boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of each text begin and where it ends, and the number of these places before each text.

    White space belongs to the word before it; what precedes the first word belongs to that.
    """
    if unit == "character":
        starts = np.flatnonzero((data & 0xC0) != 0x80)
    elif unit == "word":
        starts, _, before = words(data, offsets, NON_SPACE)
        has_words = np.diff(before) > 0
        starts[before[:-1][has_words]] = offsets[:-1][has_words]
    else:
        raise ValueError("unit must be 'character' or 'word'")
    before = np.searchsorted(starts, offsets)
    return np.insert(starts, before[1:], offsets[1:]), before + np.arange(len(offsets))


@dataclass(frozen=True)
class Marks:
    """What stands before each part. No mark may begin with the end of another."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None, unit: str = "character", seed: int = 1,
              plain_percent: int = 10, spm_percent: int = 20, marks: Marks = Marks()) -> DataFrame:
    """``docs`` with each whole text prepared for filling in its middle.

    Adds ``form`` ('psm', 'spm' or 'plain'), ``n_units``, ``prefix_units`` and ``middle_units`` (null
    if plain) and ``output``. Texts that are empty or hold a mark stay plain; null counts as empty, and
    a null key as ''. Rows with equal keys and texts are treated alike. ``plain_percent`` of the
    others stay plain, and ``spm_percent`` of the rest put the suffix first.
    """
    p, s, m = (x.encode() for x in (marks.prefix, marks.suffix, marks.middle))

    def compute(texts: pa.Array, keys: pa.Array) -> list:
        data, offsets = utf8(texts)
        places, before = boundaries(data, offsets, unit)
        index, n_units = RankIndex(places), np.diff(before) - 1
        chosen = [hashlib.sha256(f"{seed}:{k or ''}".encode()).digest() for k in keys.to_pylist()]
        drawn = np.frombuffer(b"".join(chosen), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
        cuts = np.sort(drawn[:, :2] % (n_units + 1)[:, None], axis=1)
        at = index.offsets(before[:-1, None] + cuts)
        whole, out = data.tobytes(), ([], [], [], [], [])
        for a, b, n, (_, _, h3, h4), (one, two), (i, j) in zip(offsets.tolist(), offsets[1:].tolist(), n_units.tolist(), drawn.tolist(), cuts.tolist(), at.tolist()):
            source = whole[a:b]
            if not source or h3 % 100 >= 100 - plain_percent or p in source or s in source or m in source:
                row = ("plain", n, None, None, source)
            elif h4 % 100 < spm_percent:
                row = ("spm", n, one, two - one, b"".join((s, whole[j:b], p, whole[a:i], m, whole[i:j])))
            else:
                row = ("psm", n, one, two - one, b"".join((p, whole[a:i], s, whole[j:b], m, whole[i:j])))
            for column, value in zip(out, row):
                column.append(value)
        return [*out[:4], pa.array(out[4], pa.binary()).cast(pa.string())]

    added = "form string, n_units bigint, prefix_units bigint, middle_units bigint, output string"
    return with_text_columns(docs, added, compute, [text, key], keep)


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`rearrange` started from."""
    parts = F.split(output, "|".join(rf"\Q{x}\E" for x in (marks.prefix, marks.suffix, marks.middle)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
