"""Named streaming queries over a folder of extract tables.

Each takes ``(spark, data_dir)``, streams one extract table of ``data_dir``
through its job until everything available has arrived, with its checkpoint
and outputs in a fresh folder under the session's shared folder, and returns
the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import new_run_dir
from starloom.streaming import jobs


def _source(data_dir: str, name: str) -> str:
    """A file pattern matching exactly ``<name>.parquet``; the file source lists patterns, not files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed sales lines appended by the streaming ingest."""
    root = new_run_dir(spark, "stream-sales")
    sink = f"{root}/silver/crm_sales_details"
    jobs.run_once(jobs.start_sales_ingest(spark, _source(data_dir, "crm_sales_details"), sink, f"{root}/_checkpoint"))
    return spark.read.parquet(sink)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, sales and orders maintained over the sales stream."""
    root = new_run_dir(spark, "stream-monthly")
    changes = f"{root}/monthly_changes"
    jobs.run_once(jobs.start_monthly_sales(spark, _source(data_dir, "crm_sales_details"), changes,
                                           f"{root}/_checkpoint"))
    return jobs.monthly_sales(spark, changes)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line counts of the streaming landing ingest."""
    root = new_run_dir(spark, "stream-landing")
    jobs.run_once(jobs.start_landing_ingest(spark, _source(data_dir, "landing_lines"), root, f"{root}/_checkpoint"))
    return jobs.landing_stream_counts(spark, root)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver customer table after merging the arriving CRM records."""
    root = new_run_dir(spark, "stream-upsert")
    jobs.run_once(jobs.start_customer_upsert(spark, _source(data_dir, "crm_cust_info"), root, f"{root}/_checkpoint"))
    return jobs.current_customers(spark, root)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer after merging the arriving CRM records."""
    root = new_run_dir(spark, "stream-history")
    jobs.run_once(jobs.start_customer_history(spark, _source(data_dir, "crm_cust_info"), root, f"{root}/_checkpoint"))
    return jobs.customer_history(spark, root)
