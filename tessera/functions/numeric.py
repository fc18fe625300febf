"""Null-aware arithmetic used by the counter normalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c) -> Column:
    """The value, or 0 when it is NULL."""
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    den = _col(den).cast("double")
    return _col(num).cast("double") / F.when(den != 0, den)


def sum_zero_filled(*cols) -> Column:
    """Adds columns, counting NULL as 0."""
    return reduce(lambda a, b: a + b, [zero_if_null(c) for c in cols])


def sum_strict(*cols) -> Column:
    """Adds columns; one NULL makes the total NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def net(volume, tail) -> Column:
    """Volume minus its tail counter, as a double."""
    return _col(volume).cast("double") - _col(tail).cast("double")


def scaled(c, factor: float) -> Column:
    """A counter rescaled by a constant, as a double (unit changes)."""
    return _col(c).cast("double") * F.lit(float(factor))
