"""Erasing the personal data of customers who ask for it from a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import match_key
from starloom.plans import jobs
from starloom.plans.lasting_keys import KEY_MAPS
from starloom.plans.silver import clean_demographics_id, clean_location_id
from starloom.session import held
from starloom.sources.landing import split_fields
from starloom.sources.tables import Change, remove_unused
from starloom.streaming.jobs import customer_part

#: Bronze tables about customers whose ``cid`` is a customer number once it is cleaned.
CLEANED_IDS = {"erp_cust_az12": clean_demographics_id, "erp_loc_a101": clean_location_id}


def _without(table: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    """Rows whose ``number`` is not among ``numbers``; NULL is no number."""
    return table.join(numbers, match_key(number) == F.col("_number"), "left_anti")


def _unlinked(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows of ``table``, with NULL in ``column`` where it holds one of the distinct ``ids``."""
    kept = F.when(F.col("_id").isNull(), F.col(column)).cast(table.schema[column].dataType)
    return table.join(ids, F.col(column) == F.col("_id"), "left").withColumn(column, kept).select(table.columns)


def _unnamed_lines(lines: DataFrame, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """Quarantined lines but for those of customer files in which a field names a listed customer."""
    fields = split_fields(F.col("line"))
    names = F.concat(
        F.flatten(F.transform(fields, lambda f: F.array(match_key(f), *[match_key(clean(f)) for clean in CLEANED_IDS.values()]))),
        F.when(F.col("table_name") == "crm_cust_info", F.array(F.concat(F.lit("id "), F.trim(F.get(fields, F.lit(0)))))).otherwise(F.array()))
    listed = numbers.select("_number").union(ids.select(F.concat(F.lit("id "), F.col("_id").cast("string"))))
    found = lines.where(F.col("table_name").isin("crm_cust_info", *CLEANED_IDS)).select("file_name", "line_no", F.explode(names).alias("_number"))
    return lines.join(found.join(listed, "_number", "left_semi").select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_anti")


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, as_of: dt.date, loaded_at: dt.datetime | None = None,
                    catalog: str | None = None) -> list[str]:
    """Erase the customers listed in ``requests`` (column ``cst_id``) from all layers under ``root``, in one release.

    A customer's numbers are those of its CRM records.  Bronze loses all CRM
    records with a listed id or number, and the demographics and locations with such a
    number.  Sales lines stay, without customer id, so totals do not change.  The silver and gold tables
    that depend on these are built anew.  Quarantined lines that name a listed customer go, as do
    the parsed lines of the last delivery and the customer's history; a lasting surrogate key stays
    taken, but no longer says whose it was.  Erasing the same customers again changes nothing.

    Then no release but the new one can be read: the folders of older ones are
    removed if this process wrote them.  Returns the folders that earlier processes
    left behind.  **They may still hold erased customers, and whoever runs the warehouse must
    delete them**; an empty list means that nothing is left.
    """
    change = Change(spark, root)
    bronze = {name: change.scan("bronze", name) for name in ("crm_cust_info", "crm_sales_details", *CLEANED_IDS)}
    customers = bronze["crm_cust_info"]
    listed = requests.where("cst_id is not null").select(F.col("cst_id").alias("_id")).distinct()
    known = customers.where("cst_key is not null").join(listed, F.col("cst_id") == F.col("_id"), "left_semi") \
        .select(match_key(F.col("cst_key")).alias("_number")).distinct()

    with held(listed) as ids, held(known) as numbers:
        change.replace(_without(customers.join(ids, F.col("cst_id") == F.col("_id"), "left_anti"), F.col("cst_key"), numbers), "bronze", "crm_cust_info")
        change.replace(_unlinked(bronze["crm_sales_details"], "sls_cust_id", ids), "bronze", "crm_sales_details")
        for name, clean in CLEANED_IDS.items():
            change.replace(_without(bronze[name], clean(F.col("cid")), numbers), "bronze", name)
        if change.has("bronze", "quarantined_lines"):
            change.replace(_unnamed_lines(change.scan("bronze", "quarantined_lines"), ids, numbers), "bronze", "quarantined_lines")
        if change.has("bronze", "parsed_lines"):
            change.replace(change.scan("bronze", "parsed_lines").limit(0), "bronze", "parsed_lines")
        if change.has("silver", "customer_history"):
            history = change.scan("silver", "customer_history").join(ids, F.col("cst_id") == F.col("_id"), "left_anti")
            change.replace_parts(history.withColumn("part", customer_part()), "silver", "customer_history", "part", whole=True)
        if change.has("gold", KEY_MAPS["dim_customers"]):
            members = ids.select(F.col("_id").cast("string").alias("_id"))
            change.replace(_unlinked(change.scan("gold", KEY_MAPS["dim_customers"]), "member", members), "gold", KEY_MAPS["dim_customers"])

    jobs.write_silver(change, as_of, loaded_at, names=list(bronze))
    jobs.write_gold(change, names=["dim_customers", "fact_sales"])
    change.publish(catalog)
    return remove_unused(spark, root, most=1)
