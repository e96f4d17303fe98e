"""Ordering operators: recency ranking, deduplication, validity periods, dense keys.

Deduplication is written as an aggregate so Spark combines rows map-side
before the shuffle: a key that holds a large share of the rows costs one
partial result per input partition, not a giant sort in one task.  Dense
surrogate keys are built from a range-partitioned sort plus per-partition
offsets, so numbering never collapses the table into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import materialize


def _ascending_key(df: DataFrame, col: Column) -> Column:
    """A column that sorts ascending in the order ``col`` sorts descending."""
    dtype = df.select(col.alias("_probe")).schema["_probe"].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"recency must be a date, timestamp or number, not {dtype.simpleString()}")


def recency_order(recency: Column, tiebreak: Sequence[str]) -> list[Column]:
    """Sort order of record versions: newest first, missing recency last, then the
    tie-break columns ascending with NULLs last."""
    return [recency.desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def rank_by_recency(df: DataFrame, keys: Sequence[str], recency: Column, tiebreak: Sequence[str],
                    out: str = "recency_rank") -> DataFrame:
    """Number each key's rows 1..n, newest first (see :func:`recency_order`).

    Runs as :func:`number_within_groups`, so one id with a large share of the
    rows (or the group of NULL ids) is numbered by many tasks.
    """
    return number_within_groups(df.withColumn("_recency", recency), keys,
                                recency_order(F.col("_recency"), tiebreak), out).drop("_recency")


def recency_winner(df: DataFrame, recency: Column, tiebreak: Sequence[str]) -> Column:
    """Sort key whose minimum is the row :func:`recency_order` puts first.

    Each nullable field is preceded by its NULL flag so NULLs sort last.
    """
    fields = [recency.isNull().alias("_r_null"), _ascending_key(df, recency).alias("_r_val")]
    for i, name in enumerate(tiebreak):
        fields.append(F.col(name).isNull().alias(f"_t{i}_null"))
        fields.append(F.col(name).alias(f"_t{i}"))
    return F.struct(*fields)


def keep_latest(df: DataFrame, keys: Sequence[str], recency: Column, tiebreak: Sequence[str]) -> DataFrame:
    """One row per key: the newest record, ties broken by ``tiebreak`` ascending, NULLs last.

    Equals filtering :func:`rank_by_recency` to rank 1, but runs as a ``min``
    aggregate with partial aggregation, which is immune to hot keys.  Rows are
    returned unchanged with the input's columns.  Columns that are tie-breaks
    already ride in the sort key, so only the others are carried beside it,
    which keeps the aggregation buffer and the shuffled rows small.
    """
    in_order = {name: f"_win._order._t{i}" for i, name in enumerate(tiebreak)}
    payload = [c for c in df.columns if c not in keys and c not in in_order]
    fields = [recency_winner(df, recency, tiebreak).alias("_order")]
    if payload:
        fields.append(F.struct(*payload).alias("_row"))
    latest = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_win"))
    source = {**{c: f"_win._row.{c}" for c in payload}, **in_order}
    return latest.select(*[F.col(c) if c in keys else F.col(source[c]).alias(c) for c in df.columns])


def derive_end_dates(df: DataFrame, keys: Sequence[str], start: str, out: str,
                     tiebreak: Sequence[str] = (), gap_days: int = 0) -> DataFrame:
    """End each version at the date of the next version's start, less ``gap_days``.

    Versions of a key are ordered by ``start`` then ``tiebreak``, NULLs first
    (so a version with an unknown start is closed by the next known one); the
    last one gets NULL (still open).  Periods are half-open: valid from the start day up
    to, not including, the end day.  One key's versions are sorted by one task,
    which suits version tables such as a product catalog, whose versions per key
    stay few as sales grow.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(),
                                               *[F.col(c).asc_nulls_first() for c in tiebreak])
    next_start = F.lead(F.col(start)).over(window).cast("date")
    end = F.date_sub(next_start, gap_days) if gap_days else next_start
    return df.withColumn(out, end)


def _positioned(df: DataFrame, sort: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``sort``, tagged with partition and position.

    The tagged rows are checkpointed, so every use reads the same partitions and
    positions, also after an executor was lost.  That also allows a random last
    range key, which spreads rows whose sort values are all equal (exact copies)
    over several partitions; such rows are interchangeable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ranged = df.withColumn("_spread", F.rand(17)).repartitionByRange(n, *sort, F.col("_spread")) \
        .sortWithinPartitions(*sort)
    return materialize(ranged.select(
        *[F.col(c) for c in columns],
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ))


def assign_surrogate_key(df: DataFrame, out: str, order: Sequence[Column],
                         partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order``: dense, unique and rising with the order.

    The rows are range-partitioned and sorted on ``order``; each row's key is
    its partition's offset (rows in earlier partitions, from a table with one
    row per partition) plus its position inside the partition, so numbering
    never moves the table into one partition.  Fully equal rows take their
    keys in either order.
    """
    columns = df.columns
    positioned = _positioned(df, order, partitions)
    per_part = positioned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast is bounded by the partition count.
    keyed = positioned.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("bigint")
    return keyed.select(key.alias(out), *[F.col(c) for c in columns])


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str,
                         partitions: int | None = None) -> DataFrame:
    """``row_number()`` within each group of ``keys`` in ``order``, without a hot-group task.

    Equal to ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``
    (NULL keys form one group), but a group holding a large share of the rows
    is split over several range partitions instead of being sorted by one
    task.  Each row's number is the count of its group's rows in earlier
    partitions plus its position among its group's rows in its own partition;
    the per-(group, partition) counts have at most one row per group and
    partition boundary, and are joined back on (group, partition), which
    spreads a hot group over as many tasks as it spans partitions.
    """
    columns = df.columns
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    positioned = _positioned(df, sort, partitions)
    spans = positioned.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], F.col("_part").alias("_gp"),
                         "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = F.col("_part") == F.col("_gp")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_g{i}"))
    joined = positioned.join(spans, cond, "inner")
    number = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select(*[F.col(c) for c in columns], number.alias(out))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Replace ``values`` by their running totals within each group of ``keys`` in ``order``, without a hot-group task.

    Rows must differ in ``keys`` and ``order``.  As in :func:`number_within_groups`, a group may span several range
    partitions: totals run inside each of them and start from what the group has in earlier ones.
    """
    positioned = _positioned(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), partitions)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = positioned.groupBy(*keys, "_part").agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, "_part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(*keys, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    running = positioned.withColumns({v: F.sum(v).over(within) for v in values}).join(starts, [*keys, "_part"])
    return running.select(*[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in values else F.col(c) for c in df.columns])


def rank_within_groups(df: DataFrame, keys: Sequence[str], by: Sequence[str], out: str,
                       descending: bool = True, partitions: int | None = None) -> DataFrame:
    """``rank()`` within each group of ``keys`` ordered on ``by``, without a hot-group task.

    Equal to ``rank().over(Window.partitionBy(*keys).orderBy(*by))`` (descending
    by default, NULLs last; NULL keys form one group): tied rows share a rank
    and the next rank skips.  Rows are numbered with :func:`number_within_groups`,
    and a tie's rank is the smallest number among its rows, found by an
    aggregate (combined map-side) and joined back null-safely on the group
    and the ordering values, a join adaptive execution can split if one tie
    holds many rows.
    """
    direction = (lambda c: F.col(c).desc_nulls_last()) if descending else (lambda c: F.col(c).asc_nulls_last())
    numbered = number_within_groups(df, keys, [direction(c) for c in by], "_n", partitions)
    tie_columns = list(keys) + [c for c in by if c not in keys]
    ties = numbered.groupBy(*tie_columns).agg(F.min("_n").alias("_first")).select(
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_columns)], "_first")
    cond = None
    for i, c in enumerate(tie_columns):
        term = F.col(c).eqNullSafe(F.col(f"_t{i}"))
        cond = term if cond is None else cond & term
    joined = numbered.join(ties, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_first").cast("int").alias(out))


def top_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, out: str,
                      buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` in ``order``, numbered 1..k.

    Equal to filtering ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``
    to ``<= k`` when ``order`` is total.  It runs in two passes so a group
    holding a large share of the rows is not sorted by one task: each group is
    first cut into ``buckets`` sub-groups by a hash of the whole row and only
    every sub-group's first ``k`` rows are kept; the group's first ``k`` rows
    are among them, so the second pass numbers at most ``k * buckets`` rows per
    group.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    first_pass = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    candidates = df.withColumn("_bucket", bucket).withColumn("_p", F.row_number().over(first_pass)) \
        .where(F.col("_p") <= k).drop("_bucket", "_p")
    second_pass = Window.partitionBy(*keys).orderBy(*order)
    ranked = candidates.withColumn(out, F.row_number().over(second_pass).cast("int"))
    return ranked.where(F.col(out) <= k)
