"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from extract_folders import data_dir
from starloom.plans import queries as Q
from starloom.plans.warehouse import star
from starloom.sources.tables import read_extract

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile(spark, folder):
    sales = read_extract(spark, data_dir(folder), "crm_sales_details")
    n = sales.count()
    got = {r["column_name"]: r for r in Q.approx_column_profile(spark, data_dir(folder)).collect()}
    assert set(got) == set(sales.columns)
    for c in sales.columns:
        exact = sales.agg(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("d")).first()
        assert got[c]["rows"] == n and got[c]["nulls"] == exact["nulls"]
        assert abs(got[c]["distinct_estimate"] - exact["d"]) <= 0.05 * exact["d"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_by_month(spark, folder):
    got = {r["month_start"]: r for r in Q.approx_distinct_customers_by_month(spark, data_dir(folder)).collect()}
    sales = Q.silver_sales(spark, data_dir(folder)).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    exact = sales.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
        F.count("*").alias("lines"), F.count_distinct("sls_cust_id").alias("d")).collect()
    assert set(got) == {r["m"] for r in exact}
    for r in exact:
        assert got[r["m"]]["lines"] == r["lines"]
        assert abs(got[r["m"]]["customers_estimate"] - r["d"]) <= 0.05 * r["d"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_quantiles_rank_error(spark, folder):
    got = {r["category"]: r for r in Q.approx_sales_quantiles(spark, data_dir(folder)).collect()}
    fact = star(spark, data_dir(folder)).fact_sales(("category",)).where(F.col("sales_amount").isNotNull())
    groups: dict = {}
    for r in fact.select("category", "sales_amount").collect():
        groups.setdefault(r["category"], []).append(r["sales_amount"])
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "quantile must be one of the amounts"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
