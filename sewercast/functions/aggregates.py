"""Aggregates that keep the missing-value semantics of the source analysis:
a sum over a group with any missing term is itself missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: Column | str) -> Column:
    """True when no row of the group has a null ``c`` (an aggregate)."""
    return F.count(F.lit(1)) == F.count(_col(c))


def strict_sum(c: Column | str) -> Column:
    """Sum that is null when any term of the group is null.

    Spark's ``sum`` skips nulls; the analysis this library reproduces treats
    one missing value as making the whole sum missing.  Both counts are
    partial aggregates, so this keeps map-side combining.
    """
    x = _col(c)
    return F.when(all_present(x), F.sum(x))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of two columns without nulls; null if either doesn't vary, where ``corr`` divides by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
