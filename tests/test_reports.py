"""Free-form reports checked against exact recomputation: segments and the silver check suite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from extract_folders import data_dir
from starloom.plans import queries as Q

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_segments(spark, folder):
    seg = {r["cst_id"]: r for r in Q.customer_segments(spark, data_dir(folder)).collect()}
    customers = {r["cst_id"] for r in Q.silver_customers(spark, data_dir(folder)).collect()}
    assert set(seg) == customers
    sales = Q.silver_sales(spark, data_dir(folder)).where(F.col("sls_cust_id").isNotNull())
    exact = {r["sls_cust_id"]: r for r in sales.groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("f"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("m")).collect()}
    for cid, r in seg.items():
        if cid in exact:
            assert (r["frequency"], r["monetary"]) == (exact[cid]["f"], exact[cid]["m"])
            assert all(1 <= r[s] <= 5 for s in ("f_score", "m_score")) and r["segment"] != "no purchases"
            assert r["r_score"] is None or 1 <= r["r_score"] <= 5
        else:
            assert r["segment"] == "no purchases" and r["frequency"] == 0 and r["r_score"] is None
    buyers = [r for r in seg.values() if r["f_score"] is not None]
    top = [r["frequency"] for r in buyers if r["f_score"] == 5]
    bottom = [r["frequency"] for r in buyers if r["f_score"] == 1]
    if top and bottom:
        assert min(top) >= max(bottom)


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_check_suite_counts(spark, folder):
    d = data_dir(folder)
    suite = {r["check_name"]: r for r in Q.silver_quality_checks(spark, d).collect()}
    assert len(suite) == 16
    assert suite["order_date_sequence"]["violations"] == Q.check_date_sequence(spark, d).count()
    assert suite["sales_measures"]["violations"] == Q.check_measures(spark, d).count()
    assert suite["birth_date_range"]["violations"] == Q.check_date_range(spark, d).count()
    assert suite["due_date_raw"]["violations"] == Q.check_int_dates(spark, d).where(
        F.col("column_name") == "sls_due_dt").count()
    assert suite["customer_key_unique"]["violations"] == 0
    assert suite["product_key_unique"]["violations"] == 0
    assert suite["product_period_order"]["violations"] == 0
    assert suite["marital_status_domain"]["passed"] and suite["product_line_domain"]["passed"]
    assert suite["gender_domain"]["passed"]
    for r in suite.values():
        assert r["passed"] == (r["violations"] == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_cohorts(spark, folder):
    rows = Q.customer_retention_by_cohort(spark, data_dir(folder)).collect()
    assert len({(r["cohort_month"], r["month_start"]) for r in rows}) == len(rows)
    first_month = {r["cohort_month"]: r for r in rows if r["months_since_first"] == 0}
    for r in rows:
        assert r["months_since_first"] >= 0 and r["month_start"] >= r["cohort_month"]
        assert 0 < r["customers"] <= r["cohort_size"]
    for month, r in first_month.items():
        assert r["customers"] == r["cohort_size"]
    assert {r["cohort_month"] for r in rows} == set(first_month)
    sales = Q.silver_sales(spark, data_dir(folder)).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    known = sales.join(Q.silver_customers(spark, data_dir(folder)).select("cst_id"),
                       F.col("sls_cust_id") == F.col("cst_id"), "left_semi")
    assert sum(r["cohort_size"] for r in first_month.values()) == known.select("sls_cust_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_totals_equal_keyed_fact(spark, folder):
    # Customers matching several dimension rows occur in both folders, so the weights are exercised.
    from collections import Counter
    from starloom.plans.warehouse import star
    st = star(spark, data_dir(folder))
    fact = st.fact_sales().where(F.col("product_key").isNotNull())
    per_product = fact.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("orders"), F.count_distinct("customer_key").alias("customers"),
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"))
    keyed = st.dim_products.select("product_key", "product_number", "category") \
        .join(per_product, "product_key", "left").select(
            "product_key", "product_number", "category",
            F.coalesce("orders", F.lit(0)), F.coalesce("customers", F.lit(0)),
            F.coalesce("s", F.lit(0)).cast("bigint"), F.coalesce("q", F.lit(0)).cast("bigint"))
    got = Q._product_totals(st)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in keyed.collect())
