"""Data-quality checks.  A check returns its offending rows and passes when it returns none.

Rule checks over several columns of one table scan the table once: each row
emits one output row per violated rule through ``explode`` of a compacted array
of issue texts, instead of one scan per rule glued together by unions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` occurring more than once: (unique_field, n_records)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("__parent_key"))
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def _rule_rows(
    df: DataFrame, source_table: str, rules: Sequence[tuple[Column, str]], id_col: str | None
) -> DataFrame:
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, text in rules]))
    cols = [F.lit(source_table).alias("source_table")]
    if id_col is not None:
        cols.append(F.col(id_col).alias("order_id"))
    cols.append(F.explode(issues).alias("issue"))
    return df.select(*cols)


def null_rule_rows(df: DataFrame, source_table: str, cols: Sequence[str], id_col: str | None = "order_id") -> DataFrame:
    """One row per row and listed column that is NULL, with issue '<column> is null'."""
    return _rule_rows(df, source_table, [(F.col(c).isNull(), f"{c} is null") for c in cols], id_col)


def negative_rule_rows(df: DataFrame, source_table: str, cols: Sequence[str], id_col: str = "order_id") -> DataFrame:
    """One row per row and listed measure that is negative, with issue '<measure> < 0'."""
    return _rule_rows(df, source_table, [(F.col(c) < 0, f"{c} < 0") for c in cols], id_col)
