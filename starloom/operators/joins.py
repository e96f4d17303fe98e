"""Join operators: semi joins and NOT IN anti joins.

All joins are equi-joins on key expressions, so Spark can pick broadcast,
shuffle-hash or sort-merge joins from runtime sizes.  NOT IN keeps its SQL
meaning (a NULL in the parent list means no row qualifies) without
broadcasting the parent: the NULL test is a one-value scalar subquery and the
membership test a plain anti join that may shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matching_keys(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (each row at most once)."""
    right = other.select(other_key.alias("_ok"))
    return df.withColumn("_k", key).join(right, F.col("_k") == F.col("_ok"), "left_semi").drop("_k")


def _parent_has_null(keys: DataFrame, name: str) -> Column:
    """Scalar subquery: 1 when the parent key list holds a NULL, else NULL or 0."""
    return keys.select(F.max(F.col(name).isNull().cast("int"))).scalar()


def unmatched_keys(df: DataFrame, key: Column, parent: DataFrame, parent_key: Column,
                   null_aware: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is not among the parent keys.

    With ``null_aware`` this is SQL's ``key NOT IN (parent keys)``: a NULL
    child key never qualifies and a NULL parent key empties the result.
    Without it, it is a plain anti join that keeps NULL child keys.
    """
    parent_keys = parent.select(parent_key.alias("_pk"))
    out = df.withColumn("_ck", key).join(parent_keys, F.col("_ck") == F.col("_pk"), "left_anti")
    if null_aware:
        has_null = F.coalesce(_parent_has_null(parent_keys, "_pk"), F.lit(0))
        out = out.where(F.col("_ck").isNotNull() & (has_null == 0))
    return out.drop("_ck")


def unmatched_any_key(df: DataFrame, tests: Sequence[tuple[Column, DataFrame, Column]]) -> DataFrame:
    """Rows for which at least one ``key NOT IN (parent keys)`` test is true.

    Each test is a left join to the parent's distinct keys plus the NULL rule
    of NOT IN, so the OR of several tests never needs a nested-loop join.
    Rows are kept with repeats and their own columns only.
    """
    out = df
    flags = []
    for i, (key, parent, parent_key) in enumerate(tests):
        keys = parent.select(parent_key.alias(f"_pk{i}")).distinct()
        has_null = F.coalesce(_parent_has_null(keys, f"_pk{i}"), F.lit(0))
        out = out.withColumn(f"_ck{i}", key).join(
            keys.where(F.col(f"_pk{i}").isNotNull()), F.col(f"_ck{i}") == F.col(f"_pk{i}"), "left")
        flags.append(F.col(f"_ck{i}").isNotNull() & F.col(f"_pk{i}").isNull() & (has_null == 0))
    cond = flags[0]
    for flag in flags[1:]:
        cond = cond | flag
    return out.where(cond).select(*df.columns)
