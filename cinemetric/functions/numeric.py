"""Numeric expressions: rating validity, clamping and per-row errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 0.5
MAX_STARS = 5.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating="rating") -> Column:
    """Non-null rating within [0.5, 5]; never null itself."""
    r = _col(rating)
    return F.coalesce(r.between(MIN_STARS, MAX_STARS), F.lit(False))


def clamp_range(x, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Limit to [lo, hi]; null stays null."""
    c = _col(x)
    return F.when(c > F.lit(hi), F.lit(hi)).when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def residual(rating, pred) -> Column:
    return _col(rating) - _col(pred)


def squared(x) -> Column:
    c = _col(x)
    return c * c
