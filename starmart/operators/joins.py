"""Join patterns of the star schema.

Every join is a single equality, so NULL keys never match.  No side is forced
to broadcast: Spark's size check (``autoBroadcastJoinThreshold``, re-applied at
runtime by adaptive execution) broadcasts small dimensions and falls back to a
sort-merge join, with skew splitting, for large ones.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    df: DataFrame, dim: DataFrame, natural: str, key: str, *, on: str | Column | None = None
) -> DataFrame:
    """Swap a natural key for a dimension's surrogate key (left join; NULL when unmatched).

    ``on`` names the fact column to match when it differs from ``natural``.
    Duplicate natural keys in the dimension multiply the fact rows.
    """
    side = dim.select(F.col(natural).alias("__nat"), F.col(key))
    probe = F.col(on) if isinstance(on, str) else (on if on is not None else F.col(natural))
    return df.join(side, probe == F.col("__nat"), "left").drop("__nat")


def with_blank_rows(children: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``children`` plus one otherwise NULL row for each value of ``key`` in ``keys`` that has no child.

    An inner join to these rows gives what a left join to ``children`` gives, for parents that have a key.
    A left outer join cannot split its right side, so one key holding a large share of ``children`` would be
    joined in a single task; adaptive execution can split an inner join on either side.
    """
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    lacking = keys.join(children.select(key).distinct(), key, "left_anti")
    return children.unionByName(lacking, allowMissingColumns=True)
