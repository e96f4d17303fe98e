"""Data-quality checks.

A check returns the offending rows (or values with their counts); an empty
result means the check passes.  Profiles return value domains for review.
All checks are single aggregations or filters, so they run map-side first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, plus NULL when any key is NULL, with counts."""
    counts = df.groupBy(key).agg(_rows())
    return counts.where((F.col("rows") > 1) | F.col(key).isNull())


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def has_outer_space(col: Column) -> Column:
    """True when the text starts or ends with a space (U+0020); NULL is never flagged."""
    return col.startswith(" ") | col.endswith(" ")


def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column starts or ends with a space."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(has_outer_space(F.col(c)), F.lit(False))
    return df.where(cond)


def whitespace_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form of :func:`check_whitespace`: (column_name, value, rows) per flagged value."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    flagged = long.where(has_outer_space(F.col("value")))
    return flagged.groupBy("column_name", "value").agg(_rows())


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below 0."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def profile_domains(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every distinct value of each column, NULL included."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    return long.groupBy("column_name", "value").agg(_rows())


def check_period_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose period ends before it starts; NULL ends are not flagged."""
    return df.where(F.col(end) < F.col(start))


def out_of_order(first: str, later: Sequence[str]) -> Column:
    """Whether the ``first`` date falls after any of the ``later`` dates; NULLs never flag."""
    cond = F.lit(False)
    for c in later:
        cond = cond | F.coalesce(F.col(first) > F.col(c), F.lit(False))
    return cond


def check_date_sequence(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` date falls after any of the ``later`` dates."""
    return df.where(out_of_order(first, later))


def bad_int_date(col: Column, lo: int = 19000101, hi: int = 20500101) -> Column:
    """A raw ``yyyyMMdd`` value that is at most 0, not 8 long, or outside ``lo``..``hi``."""
    return (col <= 0) | (F.length(col.cast("string")) != 8) | (col > hi) | (col < lo)


def check_int_dates(df: DataFrame, cols: Sequence[str], lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """(column_name, shown_value, rows) for flagged raw dates; 0 is shown as NULL."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
    flagged = long.where(bad_int_date(F.col("value"), lo, hi))
    return flagged.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("shown_value")).agg(_rows())


def check_date_range(df: DataFrame, col: str, lo: dt.date, as_of: dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``as_of``."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(as_of))).select(c).distinct()


def bad_measures(s: Column, q: Column, p: Column) -> Column:
    """Whether amount, quantity and price are inconsistent, missing or not positive."""
    return s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)


def check_measures(df: DataFrame, amount: str = "sls_sales", quantity: str = "sls_quantity",
                   price: str = "sls_price") -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent, missing or not positive."""
    s, q, p = F.col(amount), F.col(quantity), F.col(price)
    return df.where(bad_measures(s, q, p)).select(s, q, p).distinct()


def check_unique_key(dim: DataFrame, key: str) -> DataFrame:
    """Surrogate key values that occur more than once, as ``duplicate_count``."""
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return counts.where(F.col("duplicate_count") > 1)


def check_join_fanout(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Business keys that repeat after enrichment joins, with their row counts."""
    return joined.groupBy(*keys).agg(_rows()).where(F.col("rows") > 1)


def profile_source_conflicts(joined: DataFrame, primary: str, secondary: str, resolved: Column) -> DataFrame:
    """Distinct (primary, secondary) value pairs with the resolved value and row counts.

    ``resolved`` may refer only to the two compared columns.
    """
    pairs = joined.groupBy(F.col(primary), F.col(secondary)).agg(_rows())
    return pairs.select(primary, secondary, resolved.alias("resolved"), "rows")


def check_star_integrity(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows whose key is NULL or matches no row of its dimension, for any dimension."""
    out = fact
    misses = []
    for i, (dim, key) in enumerate(dims):
        keys = dim.select(F.col(key).alias(f"_dk{i}")).where(F.col(f"_dk{i}").isNotNull()).distinct()
        out = out.join(keys, F.col(key) == F.col(f"_dk{i}"), "left")
        misses.append(F.col(f"_dk{i}").isNull())
    cond = misses[0]
    for miss in misses[1:]:
        cond = cond | miss
    return out.where(cond).select(*fact.columns)


def count_faults(df: DataFrame, rules: dict[str, tuple[Column, Column | None]]) -> DataFrame:
    """Count what breaks each rule, in one pass over ``df``: ``check_name`` and ``violations``.

    A rule is a condition that faulty rows meet, and a value if distinct values count instead of rows (NULL is
    one of them).  Only faulty rows are grouped.  Rules that nothing breaks have no row.
    """
    faults = F.array(*[F.when(fault, F.struct(
        F.lit(name).alias("check_name"), F.lit(value is not None).alias("by_value"),
        (F.lit(None) if value is None else value).cast("string").alias("value"))) for name, (fault, value) in rules.items()])
    values = df.select(F.inline(F.array_compact(faults))).groupBy("check_name", "by_value", "value").agg(_rows())
    return values.groupBy("check_name").agg(F.sum(F.when(F.col("by_value"), 1).otherwise(F.col("rows"))).alias("violations"))
