"""Null and not-a-number checks over lists of columns.

NaN is a value, not a null: ``IS NOT NULL`` lets it through, while a model
cannot use it. These expressions keep the two apart and name the columns
that fail, in the order given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_nan(c: str) -> Column:
    return F.coalesce(F.isnan(F.col(c)), F.lit(False))


def all_present(cols: list[str], nan_is_missing: bool = False) -> Column:
    """True when every column is non-null (and not NaN, if asked)."""
    conds = [F.col(c).isNotNull() for c in cols]
    if nan_is_missing:
        conds += [~_is_nan(c) for c in cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def any_missing(cols: list[str], nan_is_missing: bool = False) -> Column:
    return ~all_present(cols, nan_is_missing)


def null_names(cols: list[str]) -> Column:
    """Array of the names of the columns that are null, in the order given."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def nan_names(cols: list[str]) -> Column:
    """Array of the names of the columns holding NaN, in the order given."""
    return F.filter(
        F.array(*[F.when(_is_nan(c), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def missing_names(cols: list[str]) -> Column:
    """Alias of :func:`null_names` for required-column checks."""
    return null_names(cols)
