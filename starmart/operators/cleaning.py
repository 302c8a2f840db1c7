"""Row filters and validity flags used by the cleaning layer."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(cols: Iterable[str]) -> Column:
    """True when every listed column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where all ``cols`` are non-NULL; other columns are untouched."""
    return df.where(all_present(list(cols)))


def any_negative(cols: Iterable[str]) -> Column:
    """True when any listed amount is negative; NULL amounts never count as negative."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])


def flag_negative(df: DataFrame, cols: Iterable[str], flag: str = "flag_valid") -> DataFrame:
    """Append ``flag``: 'invalid' when any amount in ``cols`` is negative, else 'valid'.

    Rows are labelled, never dropped; NULL and zero amounts are 'valid'.
    """
    return df.withColumn(flag, F.when(any_negative(cols), F.lit("invalid")).otherwise(F.lit("valid")))


def keep_valid(df: DataFrame, flag: str = "flag_valid") -> DataFrame:
    """Keep rows labelled 'valid' by :func:`flag_negative`."""
    return df.where(F.col(flag) == "valid")
