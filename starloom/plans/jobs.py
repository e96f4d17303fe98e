"""Load jobs: bronze from files, silver from bronze, gold from silver.

Each job refreshes its tables in a fixed order and returns an audit log with
one row per table: status, rows written, duration and error.  A job stops at
the first failed table; later tables are marked ``skipped`` and left
untouched.  By default the failure is raised after it is logged; with
``on_error="report"`` the log is returned instead.  Reruns overwrite, so a
second run over the same inputs leaves identical tables.

Silver and gold tables of one load become readable together, after the last of
them is written; if one fails, readers keep the tables of the load before.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.cleanse import add_lineage, load_stamp
from starloom.operators.quality import check_primary_key
from starloom.plans.gold import dim_customers, dim_products, fact_sales
from starloom.plans.silver import build_silver, silver_customers, silver_products
from starloom.schemas import AUDIT, BRONZE, LOAD_ORDER, SOURCE_FILES
from starloom.session import held
from starloom.sources import landing
from starloom.sources.csv import read_source_csv
from starloom.sources.tables import Change, full_refresh, scan_table

GOLD_ORDER = ["dim_customers", "dim_products", "fact_sales"]
GOLD_DESCRIPTIONS = {
    "customer_key": "surrogate key of the customer", "customer_id": "customer id in the CRM", "customer_number": "customer number shared by CRM and ERP",
    "first_name": "given name", "last_name": "family name", "country": "country of residence", "marital_status": "marital status",
    "gender": "gender, from the CRM if it is known there", "birthdate": "date of birth", "create_date": "day the customer was recorded",
    "product_key": "surrogate key of the product", "product_id": "id of the product version", "product_number": "product code",
    "product_name": "product name", "category_id": "id of the product category", "category": "category name", "subcategory": "subcategory name",
    "maintenance": "whether the product needs maintenance", "cost": "unit cost", "product_line": "product line", "start_date": "first day of the version",
    "order_number": "number of the sales order", "order_date": "day of the order", "shipping_date": "day of shipping", "due_date": "day payment is due",
    "sales_amount": "amount of the line", "quantity": "units sold", "price": "price per unit",
}
GOLD_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": None}


@dataclass
class AuditEntry:
    layer: str
    table_name: str
    status: str
    rows: int | None = None
    seconds: float | None = None
    error: str | None = None
    error_class: str | None = None
    sql_state: str | None = None

    def as_tuple(self) -> tuple:
        return (self.layer, self.table_name, self.status, self.rows, self.seconds,
                self.error, self.error_class, self.sql_state)


class LoadFailed(RuntimeError):
    """A load job stopped at a failed table; ``entries`` holds its audit log."""

    def __init__(self, message: str, entries: list[AuditEntry]):
        super().__init__(message)
        self.entries = entries


def audit_frame(spark: SparkSession, entries: list[AuditEntry]) -> DataFrame:
    """The audit log as a DataFrame (one row per table; a handful of rows)."""
    return spark.createDataFrame([e.as_tuple() for e in entries], AUDIT)


def _error_fields(exc: BaseException) -> tuple[str, str | None, str | None]:
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    state = getattr(exc, "getSqlState", None)
    return (str(exc).strip() or type(exc).__name__,
            condition() if callable(condition) else None,
            state() if callable(state) else None)


def run_steps(layer: str, steps: list[tuple[str, Callable[[], int]]], on_error: str = "raise") -> list[AuditEntry]:
    """Run table loads in order, stopping at the first failure."""
    if on_error not in ("raise", "report"):
        raise ValueError("on_error must be 'raise' or 'report'")
    entries: list[AuditEntry] = []
    failed: BaseException | None = None
    for name, step in steps:
        if failed is not None:
            entries.append(AuditEntry(layer, name, "skipped"))
            continue
        start = time.monotonic()
        try:
            rows = step()
            entries.append(AuditEntry(layer, name, "success", rows, time.monotonic() - start))
        except Exception as exc:
            message, condition, state = _error_fields(exc)
            entries.append(AuditEntry(layer, name, "failed", None, time.monotonic() - start,
                                      message, condition, state))
            failed = exc
    if failed is not None and on_error == "raise":
        raise LoadFailed(f"{layer} load stopped: {failed}", entries) from failed
    return entries


def load_bronze(spark: SparkSession, source_dir: str, root: str, on_error: str = "raise") -> list[AuditEntry]:
    """Refresh the six bronze tables from the CSV extracts under ``source_dir``, CRM first; each is readable once it is written."""
    def step(name: str) -> Callable[[], int]:
        path = f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}"
        return lambda: full_refresh(read_source_csv(spark, path, BRONZE[name]), root, "bronze", name)
    return run_steps("bronze", [(name, step(name)) for name in LOAD_ORDER], on_error)


def write_silver(change: Change, as_of: dt.date, loaded_at: dt.datetime | None = None,
                 bronze: dict[str, DataFrame] | None = None, on_error: str = "raise",
                 names: list[str] = LOAD_ORDER) -> list[AuditEntry]:
    """Write the silver tables ``names`` from bronze (the warehouse's, unless given) as part of ``change``."""
    source = bronze or {name: change.scan("bronze", name) for name in LOAD_ORDER}
    models = build_silver(source, as_of, loaded_at or dt.datetime.now())
    return run_steps("silver", [(name, (lambda n=name: change.replace(models[n], "silver", n))) for name in names], on_error)


def write_gold(change: Change, silver: dict[str, DataFrame] | None = None, on_error: str = "raise",
               names: list[str] = GOLD_ORDER) -> list[AuditEntry]:
    """Write the two dimensions, then the fact over the written dimensions, as part of ``change``; of these, only ``names``.

    Reading the dimensions back for the fact keeps its keys identical to the
    published ones and avoids numbering the dimensions twice.
    """
    s = silver or {name: change.scan("silver", name) for name in LOAD_ORDER}
    builders = {
        "dim_customers": lambda: dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "fact_sales": lambda: fact_sales(s["crm_sales_details"], change.scan("gold", "dim_products"), change.scan("gold", "dim_customers")),
    }
    return run_steps("gold", [(name, (lambda n=name: change.replace(builders[n](), "gold", n))) for name in names], on_error)


def _published(change: Change, entries: list[AuditEntry], catalog: str | None = None) -> list[AuditEntry]:
    """``entries``, after publishing ``change`` if all of them succeeded."""
    if all(e.status == "success" for e in entries):
        change.publish(catalog)
    return entries


def load_silver(spark: SparkSession, root: str, as_of: dt.date, loaded_at: dt.datetime | None = None,
                bronze: dict[str, DataFrame] | None = None, on_error: str = "raise") -> list[AuditEntry]:
    """Refresh the six silver tables from bronze (the warehouse's, unless given)."""
    change = Change(spark, root)
    return _published(change, write_silver(change, as_of, loaded_at, bronze, on_error))


def publish_gold(spark: SparkSession, root: str, silver: dict[str, DataFrame] | None = None,
                 on_error: str = "raise", catalog: str | None = None) -> list[AuditEntry]:
    """Refresh the star schema from silver (the warehouse's, unless given).

    With ``catalog``, the tables are then also found by name, as
    ``<catalog>gold.dim_customers`` and so on; a rerun replaces what the names show.
    """
    change = Change(spark, root)
    return _published(change, write_gold(change, silver, on_error), catalog)


def data_catalog(spark: SparkSession, database: str = "gold") -> DataFrame:
    """Describe the published gold tables: one row per table and column, read from the tables by name.

    ``example`` is a value that the column holds, as text; ``null_values`` counts its NULLs.
    """
    frames = []
    for name in GOLD_ORDER:
        table = spark.table(f"{database}.{name}")
        columns = [F.struct(
            F.lit(field.name).alias("column_name"), F.lit(i).alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(GOLD_DESCRIPTIONS[field.name]).alias("description"), F.max(F.col(field.name)).cast("string").alias("example"),
            F.count("*").alias("rows"), F.count_if(F.col(field.name).isNull()).alias("null_values"))
            for i, field in enumerate(table.schema, 1)]
        frames.append(table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, frames)


def gold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per published gold object: row count, key column and key range."""
    frames = []
    for name in GOLD_ORDER:
        key = GOLD_KEYS[name]
        df = scan_table(spark, root, "gold", name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        if key:
            aggs += [F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key")]
        else:
            aggs += [F.lit(None).cast("bigint").alias("min_key"), F.lit(None).cast("bigint").alias("max_key")]
        frames.append(df.agg(*aggs).select(F.lit(name).alias("object_name"), "rows",
                                           F.lit(key).cast("string").alias("key_column"), "min_key", "max_key"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str, as_of: dt.date,
                      loaded_at: dt.datetime | None = None, catalog: str | None = "") -> list[AuditEntry]:
    """Bronze load, silver load, gold publish; raises at the first failure, nothing after it runs.

    Silver and gold switch to the new load together.  All tables are then found by name, as
    ``bronze.crm_cust_info``, ``gold.fact_sales`` and so on, their databases prefixed by ``catalog``
    (None: no names).
    """
    entries = load_bronze(spark, source_dir, root)
    change = Change(spark, root)
    entries += write_silver(change, as_of, loaded_at)
    entries += write_gold(change)
    return _published(change, entries, catalog)


@dataclass
class GuardedRefresh:
    """What became of a guarded refresh: ``published`` or ``rejected``, and the key values at fault."""

    status: str
    violations: int
    entries: list[AuditEntry]


def guarded_refresh(spark: SparkSession, root: str, as_of: dt.date, loaded_at: dt.datetime | None = None,
                    bronze: dict[str, DataFrame] | None = None, catalog: str | None = None) -> GuardedRefresh:
    """Refresh silver and gold, but let readers see them only if the keys of customers and products are sound.

    The new silver tables are written and tested where no reader finds them.  Each
    ``cst_id`` and ``prd_id`` value that is NULL or repeats is a violation.  Without any, gold is built
    from them and all nine tables are published at once; otherwise the tables of
    the last published refresh stay as they are.
    """
    change = Change(spark, root)
    entries = write_silver(change, as_of, loaded_at, bronze)
    violations = sum(check_primary_key(change.scan("silver", name), key).count() for name, key in (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id")))
    if violations:
        return GuardedRefresh("rejected", violations, entries)
    return GuardedRefresh("published", 0, _published(change, entries + write_gold(change), catalog))


def table_rows(spark: SparkSession, root: str, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """Rows of every table that readers find: ``layer``, ``table_name`` and ``rows``."""
    change = Change(spark, root)
    names = {"bronze": LOAD_ORDER, "silver": LOAD_ORDER, "gold": GOLD_ORDER}
    return reduce(DataFrame.unionByName, [
        change.scan(layer, name).agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
        for layer in layers for name in names[layer]])


def _ingest(change: Change, lines: DataFrame) -> DataFrame:
    """Add the valid lines to the bronze tables and the others to ``quarantined_lines``; returns the parsed lines.

    They are written once, as table ``parsed_lines``, which always holds the last delivery.
    """
    change.replace(landing.parse_landing_lines(lines), "bronze", "parsed_lines")
    parsed = change.scan("bronze", "parsed_lines")
    for r in parsed.where("valid").select("table_name").distinct().collect():  # at most one row per table
        change.add(landing.typed_rows(parsed, r.table_name), "bronze", r.table_name)
    change.add(landing.quarantined_lines(parsed), "bronze", "quarantined_lines")
    return parsed


def ingest_landing_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load delivered CSV lines: typed rows added to bronze, the rest quarantined.  Returns per-file line counts."""
    change = Change(spark, root)
    parsed = _ingest(change, lines)
    change.publish()
    return landing.landing_counts(parsed)


def _update_silver(change: Change, parsed: DataFrame, as_of: dt.date, loaded_at: dt.datetime | None) -> None:
    """Bring silver up to date with the bronze rows that ``parsed`` lines have added.

    Sales, demographics, locations and categories are cleansed row by row, so only
    the new rows are, and join the table.  Of customers, those with new records are
    worked out again from all of their records.  The product catalog is small, and a new version
    changes the end of an earlier one, so it is rebuilt.
    """
    added = {r.table_name for r in parsed.where("valid").select("table_name").distinct().collect()}
    new = build_silver({name: landing.typed_rows(parsed, name) for name in LOAD_ORDER}, as_of, loaded_at)
    for name in added - {"crm_cust_info", "crm_prd_info"}:
        change.add(new[name], "silver", name)
    if "crm_prd_info" in added:
        change.replace(silver_products(change.scan("bronze", "crm_prd_info"), loaded_at), "silver", "crm_prd_info")
    if "crm_cust_info" in added:
        with held(new["crm_cust_info"].select("cst_id")) as touched:
            again = silver_customers(change.scan("bronze", "crm_cust_info").join(touched, "cst_id", "left_semi"), loaded_at)
            kept = change.scan("silver", "crm_cust_info").join(touched, "cst_id", "left_anti")
            change.replace(kept.unionByName(again), "silver", "crm_cust_info")


def apply_delivery(spark: SparkSession, lines: DataFrame, root: str, as_of: dt.date, loaded_at: dt.datetime | None = None,
                   catalog: str | None = None) -> int:
    """Carry delivered CSV lines through the whole warehouse; returns the number of new files.

    Table ``delivered_files`` lists the files that were applied, by name; lines of
    such a file are passed over, so a repeated delivery changes nothing.  Valid lines
    join the bronze tables, others ``quarantined_lines`` with file, line number and reason.
    Silver is updated where rows were added.  Gold is built anew, as its keys are dense in the order
    of all members.  Everything, the list of files included, is published at once, so that a
    failed delivery leaves no trace and can simply be applied again.
    """
    change, loaded_at = Change(spark, root), loaded_at or dt.datetime.now()
    if change.has("bronze", "delivered_files"):
        lines = lines.join(change.scan("bronze", "delivered_files").select("file_name"), "file_name", "left_anti")
    parsed = _ingest(change, lines)
    files = landing.landing_counts(parsed).withColumn("dwh_create_date", load_stamp(loaded_at))
    new = change.add(files, "bronze", "delivered_files")
    if new:
        _update_silver(change, parsed, as_of, loaded_at)
        write_gold(change)
        change.publish(catalog)
    return new


def source_system_of(path: Column) -> Column:
    """Source system of a delivered file, from its folder name ``source_<system>``."""
    return F.regexp_extract(path, r"source_([^/]+)/[^/]*$", 1)


def lineage_report(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Read every extract with lineage tags; one row per table and lineage triple with its row count."""
    frames = []
    for name in LOAD_ORDER:
        raw = read_source_csv(spark, f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}", BRONZE[name])
        tagged = add_lineage(raw, source_system_of(F.col("_metadata.file_path")), loaded_at)
        frames.append(tagged.groupBy("source_system", "source_file", "loaded_at")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "source_system", "source_file", "loaded_at", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
