"""Forest-share bands.

The reports call them quartiles, but they are fixed, right-closed bands of the rounded
share: 25, 50 and 75 belong to the lower band, and shares above 100 fall in the top band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, lowest first, with their inclusive upper edges (the last band is open).
BAND_LABELS = ("0-25%", "25-50%", "50-75%", "75-100%")
BAND_EDGES = (25.0, 50.0, 75.0)


def share_band(share: Column, edges=BAND_EDGES, labels=BAND_LABELS) -> Column:
    """Band label for a share; NULL for a NULL share."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(share <= F.lit(edge), F.lit(label)) if expr is None else expr.when(share <= F.lit(edge), F.lit(label))
    return F.when(share.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def band_rank(band: Column, labels=BAND_LABELS) -> Column:
    """Position of a band label in the band order, 0 for the lowest band."""
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(band == F.lit(label), F.lit(i)) if expr is None else expr.when(band == F.lit(label), F.lit(i))
    return expr
