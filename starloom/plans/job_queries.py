"""Named queries that run load jobs and report what they wrote.

Each takes ``(spark, data_dir)``, runs a job into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``, else the SQL warehouse
folder) and returns the job's log or counts as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import jobs
from starloom.plans.silver import build_silver
from starloom.plans.warehouse import AS_OF, LOADED_AT
from starloom.session import new_run_dir
from starloom.sources import landing, line_repair
from starloom.sources.tables import Change, read_extracts, read_table

LOG_COLUMNS = ["layer", "table_name", "status", "rows", "seconds"]


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six silver tables with the extracts of ``data_dir`` as bronze; the load log."""
    root = new_run_dir(spark, "silver-load")
    entries = jobs.load_silver(spark, root, AS_OF, LOADED_AT, bronze=read_extracts(spark, data_dir))
    return jobs.audit_frame(spark, entries).select(*LOG_COLUMNS)


def publish_gold(spark: SparkSession, data_dir: str, root: str | None = None, catalog: str = "") -> DataFrame:
    """Publish the star schema built from the extracts; one summary row per gold table.

    The tables are stored under ``root`` (by default in the SQL warehouse folder)
    and found as ``<catalog>gold.dim_customers`` and so on, also by later sessions of the same catalog.
    """
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starloom"
    silver = build_silver(read_extracts(spark, data_dir), AS_OF, LOADED_AT)
    jobs.publish_gold(spark, root, silver=silver, catalog=catalog)
    return jobs.gold_summary(spark, root)


def store_warehouse(spark: SparkSession, data_dir: str, root: str) -> None:
    """Store the extracts of ``data_dir`` as bronze, with the silver and gold tables built from them."""
    change = Change(spark, root)
    for name, extract in read_extracts(spark, data_dir).items():
        change.replace(extract, "bronze", name)
    jobs.write_silver(change, AS_OF, LOADED_AT)
    jobs.write_gold(change)
    change.publish()


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered files in ``landing_lines`` to a warehouse of the extracts; each table's rows before and after."""
    root = new_run_dir(spark, "delivery")
    store_warehouse(spark, data_dir, root)
    before = jobs.table_rows(spark, root).withColumnRenamed("rows", "rows_before")
    jobs.apply_delivery(spark, read_table(spark, data_dir, "landing_lines"), root, AS_OF, LOADED_AT)
    return before.join(jobs.table_rows(spark, root).withColumnRenamed("rows", "rows_after"), ["layer", "table_name"])


def gold_data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and describe every column of the published tables."""
    publish_gold(spark, data_dir)
    return jobs.data_catalog(spark)


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered lines of ``landing_lines``; per-file data, loaded and quarantined counts."""
    root = new_run_dir(spark, "landing-ingest")
    return jobs.ingest_landing_files(spark, read_table(spark, data_dir, "landing_lines"), root)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines against the rows a load accepts from them."""
    return landing.file_row_counts(read_table(spark, data_dir, "landing_lines"))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and column: empty, unconvertible and over-wide field counts."""
    return landing.field_profile(read_table(spark, data_dir, "landing_lines"))


def repair_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with one field too few or too many, each with its repaired fields or the reason it stays out."""
    return line_repair.repair_shifted_lines(landing.parse_landing_lines(read_table(spark, data_dir, "landing_lines")))
