"""Punctuality bands of a delivery delay in whole days (delivered minus estimated).

Every integer falls into exactly one band; a NULL delay has no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound (inclusive) of each band and its label, from earliest to latest;
# the last band has no upper bound.
PUNCTUALITY_BANDS: list[tuple[int | None, str]] = [
    (-13, "E | EXCELENTE"),
    (-6, "O | OTIMO"),
    (0, "B | BOM"),
    (3, "T | TOLERAVEL"),
    (7, "R | RUIM"),
    (14, "G | GRAVE"),
    (28, "P | PESSIMO"),
    (None, "U | URGENTE"),
]


def classify_bands(delay: Column | str, bands: list[tuple[int | None, str]] = PUNCTUALITY_BANDS) -> Column:
    """Map a delay to its band label with one ``CASE WHEN`` chain."""
    d = F.col(delay) if isinstance(delay, str) else delay
    expr = None
    for upper, label in bands:
        cond = d.isNotNull() if upper is None else d <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
