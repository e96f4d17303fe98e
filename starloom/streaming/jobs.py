"""Structured Streaming jobs over arriving extract rows.

* Sales ingest: a stateless stream that cleanses lines by the silver rules and
  appends them to a Parquet table through the exactly-once file sink.
* Monthly sales: a stateful aggregation per (order month, order number) in the
  state store; each micro-batch adds its changed groups to a stored table, which
  is now and then reduced to the latest version of each group, as the monthly
  view is.  Late lines update their own month; nothing is dropped.
* Landing ingest: each micro-batch of delivered lines is judged, loaded or
  quarantined into batch-id partitions.
* Customer upsert and customer history: each micro-batch is merged into the
  stored table by id; merging a batch again changes nothing.

The landing sinks write one partition per batch id with overwrite, so a batch that
is replayed after a restart replaces its own output instead of adding to it;
together with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import parse_dmy
from starloom.operators.cleanse import conform_table
from starloom.operators.windows import keep_latest, recency_winner
from starloom.plans.silver import CUSTOMER_TIEBREAK, cleanse_customer_columns, silver_sales
from starloom.schemas import BRONZE
from starloom.sources import landing
from starloom.sources.tables import Change, scan_table

#: Stored customer tables are cut into so many parts.
CUSTOMER_PARTS = 32
LANDING_SCHEMA = "file_name string, line_no bigint, line string"


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder or file pattern) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


# ---------------------------------------------------------------- sales ingest

def start_sales_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Cleanse arriving sales lines and append them to the silver sales table at ``sink``.

    ``dwh_create_date`` is the timestamp of the micro-batch that wrote the line.
    """
    raw = conform_table(read_stream(spark, source, BRONZE["crm_sales_details"], max_files),
                        BRONZE["crm_sales_details"])
    cleansed = silver_sales(raw, F.localtimestamp())
    return _start(cleansed.writeStream.format("parquet").option("path", sink), checkpoint, once)


# ---------------------------------------------------------------- monthly sales

def start_monthly_sales(spark: SparkSession, source: str, changes: str, checkpoint: str,
                        once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep per-(month, order) line counts and sales in the state store; add changed groups to the table under ``changes``.

    A batch that is replayed adds the same values again, which changes no latest version.
    """
    raw = conform_table(read_stream(spark, source, BRONZE["crm_sales_details"], max_files),
                        BRONZE["crm_sales_details"])
    lines = silver_sales(raw, F.localtimestamp()).where(F.col("sls_order_dt").isNotNull())
    per_order = lines.groupBy(F.trunc("sls_order_dt", "month").alias("month_start"), "sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"))

    def write(batch: DataFrame, batch_id: int) -> None:
        change = Change(batch.sparkSession, changes)
        change.add(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "silver", "order_months", _latest_order_months)
        change.publish()

    return _start(per_order.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)


def _latest_order_months(rows: DataFrame) -> DataFrame:
    """The latest version of each order's lines in a month."""
    latest = rows.groupBy("month_start", "sls_ord_num").agg(F.max(F.struct("batch_id", "lines", "sales")).alias("_latest"))
    return latest.select("month_start", "sls_ord_num", "_latest.lines", "_latest.sales", "_latest.batch_id")


def monthly_sales(spark: SparkSession, changes: str) -> DataFrame:
    """Per month: lines, total repaired sales and distinct orders, from the stored groups."""
    latest = _latest_order_months(scan_table(spark, changes, "silver", "order_months"))
    return latest.groupBy("month_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("orders"))


# ---------------------------------------------------------------- landing ingest

def start_landing_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                         once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Judge arriving delivered lines; load valid ones per table and quarantine the rest."""
    stream = read_stream(spark, source, LANDING_SCHEMA, max_files)
    staging, quarantine = f"{root}/staging/landing", f"{root}/quarantine/landing_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        staged_path = _batch_path(staging, batch_id)
        landing.parse_landing_lines(batch).write.mode("overwrite").partitionBy("table_name").parquet(staged_path)
        staged = batch.sparkSession.read.parquet(staged_path)
        for name in BRONZE:
            landing.typed_rows(staged, name).write.mode("overwrite").parquet(
                _batch_path(f"{root}/bronze/{name}", batch_id))
        landing.quarantined_lines(staged).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, once)


def landing_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file: data lines, loaded and quarantined, over every batch staged so far."""
    return landing.landing_counts(spark.read.parquet(f"{root}/staging/landing"))


# ---------------------------------------------------------------- customer upsert

def customer_part() -> Column:
    """The part of a stored customer table that a ``cst_id`` belongs to."""
    return F.pmod(F.xxhash64("cst_id"), F.lit(CUSTOMER_PARTS))


def _merge(batch: DataFrame, root: str, name: str, merged: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
    """Merge a batch of customer records into a stored silver table.

    ``merged`` gets the records that have an id and the stored rows of the parts they
    belong to, and returns the new rows of these parts.  Parts are cut by a hash
    of the id, so a small batch rewrites a small share of the table.
    """
    change, part = Change(batch.sparkSession, root), customer_part()
    records = batch.where(F.col("cst_id").isNotNull())
    touched = [r.part for r in records.select(part.alias("part")).distinct().collect()]  # at most CUSTOMER_PARTS rows
    if touched or not change.has("silver", name):
        rows = merged(records, change.scan_parts("silver", name, "part", touched))
        change.replace_parts(rows.withColumn("part", part), "silver", name, "part")
        change.publish()


def merge_customers(batch: DataFrame, root: str) -> None:
    """Merge raw customer records into the stored silver customers under ``root``.

    A record replaces the stored one of its id if it wins by recency; an equal
    one does not.  ``dwh_create_date`` is the time of the row's last change.  The
    stored rows keep their raw ``record``, by which later records are judged.
    """
    fields = list(BRONZE["crm_cust_info"].fieldNames())

    def merged(records: DataFrame, stored: DataFrame | None) -> DataFrame:
        records = records.select(*fields, F.localtimestamp().alias("_changed"), F.lit(1).alias("_incoming"))
        if stored is not None:
            records = records.unionByName(stored.select("record.*", F.col("dwh_create_date").alias("_changed"), F.lit(0).alias("_incoming")))
        winners = keep_latest(records, ["cst_id"], parse_dmy(F.col("cst_create_date")), [*CUSTOMER_TIEBREAK, "_incoming", "_changed"])
        return cleanse_customer_columns(winners.withColumn("record", F.struct(*fields)), F.col("_changed"), keep=("record",))

    _merge(batch, root, "crm_cust_info", merged)


def start_customer_upsert(spark: SparkSession, source: str, root: str, checkpoint: str,
                          once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Merge arriving CRM customer records into the stored customers, one release of the table per micro-batch."""
    return _start_merge(spark, source, root, checkpoint, merge_customers, once, max_files)


def _start_merge(spark: SparkSession, source: str, root: str, checkpoint: str, merge: Callable[[DataFrame, str], None],
                 once: bool, max_files: int | None) -> StreamingQuery:
    schema = BRONZE["crm_cust_info"]
    raw = conform_table(read_stream(spark, source, schema, max_files), schema)
    return _start(raw.writeStream.foreachBatch(lambda batch, batch_id: merge(batch, root)), checkpoint, once)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """The merged customer table."""
    return scan_table(spark, root, "silver", "crm_cust_info").drop("record")


# ---------------------------------------------------------------- customer history

def merge_customer_history(batch: DataFrame, root: str) -> None:
    """Merge raw customer records into the stored history of customers under ``root``.

    Records of an id that are equal once cleansed are one version.  ``placed`` is the recency sort key of its best
    record; versions are numbered by it from the oldest on, so a late record finds its place
    among earlier ones and the order of arrival does not matter.  ``dwh_create_date`` is the time a version
    was first merged.  One customer's versions are sorted by one task.
    """
    def merged(records: DataFrame, stored: DataFrame | None) -> DataFrame:
        placed = recency_winner(records, parse_dmy(F.col("cst_create_date")), CUSTOMER_TIEBREAK)
        rows = cleanse_customer_columns(records.withColumn("placed", placed), F.localtimestamp(), keep=("placed",))
        if stored is not None:
            rows = rows.unionByName(stored.select(rows.columns))
        versions = rows.groupBy(*[c for c in rows.columns if c not in ("placed", "dwh_create_date")]).agg(
            F.min("placed").alias("placed"), F.min("dwh_create_date").alias("dwh_create_date"))
        oldest_first = Window.partitionBy("cst_id").orderBy(F.col("placed").desc())
        return versions.select(
            "cst_id", F.row_number().over(oldest_first).alias("version_no"), *[c for c in versions.columns if c.startswith("cst_") and c != "cst_id"],
            F.lead("cst_create_date").over(oldest_first).alias("valid_to"),
            F.lead(F.lit(False), 1, True).over(oldest_first).alias("is_current"), "dwh_create_date", "placed")

    _merge(batch, root, "customer_history", merged)


def start_customer_history(spark: SparkSession, source: str, root: str, checkpoint: str,
                           once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep every version of each customer as CRM records arrive, one release of the history per micro-batch."""
    return _start_merge(spark, source, root, checkpoint, merge_customer_history, once, max_files)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer, with its period of validity."""
    return scan_table(spark, root, "silver", "customer_history").drop("placed")


def run_once(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()

