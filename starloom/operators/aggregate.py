"""Grouping operators: key counts, domains and approximate profiles.

Exact counts use Spark's two-phase aggregation (partial, then final).  The
approximate profiles use HyperLogLog++ distinct counts and Greenwald-Khanna
quantiles, whose state per group is bounded however large the group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str | Column], min_count: int = 1,
                 out: str = "rows") -> DataFrame:
    """Row count per key, keeping keys with at least ``min_count`` rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= min_count) if min_count > 1 else counts


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The column's domain, NULL included, with row counts."""
    return count_by_key(df, [col])


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``, NULL being a value, with row counts."""
    return count_by_key(df, list(cols))


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, rows, nulls, distinct_estimate) for every column, in one scan.

    Each value is reduced to (column name, 64-bit hash of the value) and the
    long rows are grouped by column, so every group carries one HyperLogLog++
    sketch with relative standard deviation ``rsd`` and partial aggregation
    stays small; null counts and row counts are exact.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in df.columns])))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("h").isNull()).cast("bigint").alias("nulls"),
        F.approx_count_distinct("h", rsd).cast("double").alias("distinct_estimate"))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: exact non-NULL value count and approximate quantiles taken from the values.

    The rank error of each quantile is at most ``1 / accuracy`` of the group size.
    """
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("_q"))
    return agg.select(group, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
