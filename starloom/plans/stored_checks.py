"""Quality checks over the tables that a load has stored, so that a bad or stale load shows up."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality
from starloom.plans.jobs import GOLD_ORDER
from starloom.schemas import LOAD_ORDER
from starloom.sources.tables import scan_table

# Columns whose distinct values a person reviews.
DOMAINS = {"crm_cust_info": ("cst_marital_status",), "crm_prd_info": ("prd_line",), "erp_cust_az12": ("gen",),
           "erp_loc_a101": ("cntry",), "erp_px_cat_g1v2": ("maintenance",)}


def _outer_spaces(*columns: str) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(quality.has_outer_space(F.col(c)), F.lit(False)) for c in columns])


def check_tables(sales: DataFrame, silver: dict[str, DataFrame], gold: dict[str, DataFrame], as_of: dt.date,
                 earliest_birth: dt.date = dt.date(1924, 1, 1)) -> DataFrame:
    """Run all checks: ``check_name``, ``found`` (rows or values at fault) and ``passed``.

    ``sales`` is the raw sales table; ``silver`` and ``gold`` hold the stored tables by name.
    Rows of one table that break a rule are counted in one pass.  Value domains
    have no rule: ``found`` is their number of values and ``passed`` is NULL.
    """
    customers, products, lines = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    later = F.greatest(F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False)),
                       F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False)))
    by_row = [
        (customers, {"cst_key": _outer_spaces("cst_key")}),
        (products, {"prd_nm": _outer_spaces("prd_nm"), "prd_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
                    "prd_end_dt": F.col("prd_end_dt") < F.col("prd_start_dt")}),
        (silver["erp_px_cat_g1v2"], {"category": _outer_spaces("cat", "subcat", "maintenance")}),
        (sales, {"sls_due_dt": quality.bad_int_date(F.col("sls_due_dt"))}),
        (lines, {"check_date_sequence": later}),
    ]
    counts = [table.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()]).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("found")) for name in rules]))) for table, rules in by_row]
    fact = gold["fact_sales"].groupBy("product_key", "customer_key").agg(F.count("*").alias("lines"))  # few keys meet the dimensions
    missing = quality.check_star_integrity(fact, [(gold["dim_products"], "product_key"), (gold["dim_customers"], "customer_key")])
    found = {
        "cst_id": quality.check_primary_key(customers, "cst_id"), "prd_id": quality.check_primary_key(products, "prd_id"),
        "check_measures": quality.check_measures(lines),
        "check_date_range": quality.check_date_range(silver["erp_cust_az12"], "bdate", earliest_birth, as_of),
        "dim_customers_key_unique": quality.check_unique_key(gold["dim_customers"], "customer_key"),
        "dim_products_key_unique": quality.check_unique_key(gold["dim_products"], "product_key"),
    } | {column: silver[name].select(column).distinct() for name, columns in DOMAINS.items() for column in columns}
    counts += [rows.agg(F.count("*").alias("found")).select(F.lit(name).alias("check_name"), "found") for name, rows in found.items()]
    counts.append(missing.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("found")).select(
        F.lit("fact_dimension_integrity").alias("check_name"), "found"))
    reviewed = [column for columns in DOMAINS.values() for column in columns]
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.when(~F.col("check_name").isin(reviewed), F.col("found") == 0))


def check_stored_warehouse(spark: SparkSession, root: str, as_of: dt.date, sales: DataFrame | None = None) -> DataFrame:
    """:func:`check_tables` over the warehouse under ``root``; ``sales`` stands for a bronze sales table kept elsewhere."""
    read = lambda layer, names: {name: scan_table(spark, root, layer, name) for name in names}
    return check_tables(sales if sales is not None else scan_table(spark, root, "bronze", "crm_sales_details"),
                        read("silver", LOAD_ORDER), read("gold", GOLD_ORDER), as_of)
