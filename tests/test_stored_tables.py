"""Stored tables survive failed loads, are found by name, and are checked as they are."""

from __future__ import annotations

import csv
import glob
import time

import pytest
from extract_folders import data_dir
from pyspark.sql import functions as F

from starloom.plans import job_queries, jobs, queries, stored_checks
from starloom.plans.warehouse import AS_OF, LOADED_AT
from starloom.session import held, stage_table
from starloom.sources import landing
from starloom.sources.tables import append_rows, full_refresh, read_extracts, scan_table


def test_failed_refresh_leaves_the_table(spark, run_dir):
    good = spark.range(100).withColumn("text", F.lit("7"))
    full_refresh(good, run_dir, "bronze", "numbers")
    bad = good.withColumn("text", F.when(F.col("id") == 99, "x").otherwise("7").cast("int").cast("string"))
    with pytest.raises(Exception):
        full_refresh(bad, run_dir, "bronze", "numbers")
    assert scan_table(spark, run_dir, "bronze", "numbers").count() == 100
    full_refresh(good.limit(7), run_dir, "bronze", "numbers")
    append_rows(good.limit(3), run_dir, "bronze", "numbers")
    assert scan_table(spark, run_dir, "bronze", "numbers").count() == 10


def test_gold_is_found_by_name(spark, run_dir):
    for _ in range(2):
        summary = {r.object_name: r.rows for r in job_queries.publish_gold(spark, data_dir("sf0.001"), run_dir, "shop_").collect()}
        assert {name: spark.newSession().table(f"shop_gold.{name}").count() for name in jobs.GOLD_ORDER} == summary
    catalog = jobs.data_catalog(spark, "shop_gold").collect()
    assert len(catalog) == 30 and all(r.description and r.rows == summary[r.table_name] for r in catalog)
    for r in catalog:
        assert r.null_values == spark.table(f"shop_gold.{r.table_name}").where(F.col(r.column_name).isNull()).count()
        assert (r.example is None) == (r.null_values == r.rows)


@pytest.fixture(scope="module")
def stored(spark):
    bronze = read_extracts(spark, data_dir("sf0.001"))
    root = job_queries.new_run_dir(spark, "checked")
    jobs.load_silver(spark, root, AS_OF, LOADED_AT, bronze=bronze)
    jobs.publish_gold(spark, root)
    return root, bronze["crm_sales_details"]


def test_damage_after_the_load_is_found(spark, stored):
    root, sales = stored
    read = lambda layer, names: {n: scan_table(spark, root, layer, n) for n in names}
    silver, gold = read("silver", jobs.LOAD_ORDER), read("gold", jobs.GOLD_ORDER)
    before = {r.check_name: r.found for r in stored_checks.check_stored_warehouse(spark, root, AS_OF, sales).collect()}
    assert len(before) == 19
    damage = {
        "cst_key": ("crm_cust_info", F.lit(" x")), "prd_nm": ("crm_prd_info", F.lit("x ")), "prd_cost": ("crm_prd_info", F.lit(-1)),
        "prd_end_dt": ("crm_prd_info", F.lit("1900-01-01").cast("date")), "cat": ("erp_px_cat_g1v2", F.lit(" x")),
        "sls_ship_dt": ("crm_sales_details", F.lit("1900-01-01").cast("date")), "sls_price": ("crm_sales_details", F.lit(-5)),
        "bdate": ("erp_cust_az12", F.lit("1800-01-01").cast("date")), "cst_id": ("crm_cust_info", F.lit(1).cast("bigint")),
        "prd_id": ("crm_prd_info", F.lit(1).cast("bigint")), "gen": ("erp_cust_az12", F.col("cid")), "cntry": ("erp_loc_a101", F.col("cid")),
        "cst_marital_status": ("crm_cust_info", F.col("cst_key")), "prd_line": ("crm_prd_info", F.col("prd_key")),
        "maintenance": ("erp_px_cat_g1v2", F.concat("id", F.lit(" "))),
    }
    broken = dict(silver)
    for column, (table, value) in damage.items():
        broken[table] = broken[table].withColumn(column, value)
    twice = {n: t.union(t) for n, t in gold.items() if n != "fact_sales"} | {"fact_sales": gold["fact_sales"].withColumn("product_key", F.lit(-1))}
    after = {r.check_name: r for r in stored_checks.check_tables(sales.withColumn("sls_due_dt", F.lit(0)), broken, twice, AS_OF).collect()}
    for name, r in after.items():
        assert r.found > 0 and r.passed in (False, None)
        assert r.found != before[name]


def test_cohorts_reduce_lines_before_shuffling_by_customer(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = queries.customer_retention_by_cohort(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
        full = queries.customer_retention_by_cohort(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("crm_sales_details.parquet") == 1
    assert "hashpartitioning(customer_id" in full and "hashpartitioning(sls_cust_id" not in full


def test_undated_buyers_have_no_recency_score(spark):
    rows = queries.customer_segments(spark, data_dir("sf0.01")).where("frequency > 0 and recency_days is null").collect()
    assert rows and all(r.r_score is None and r.segment == "undated purchases" for r in rows)


def test_fields_equal_the_csv_module(spark):
    lines = ['a,b', '"CU-1,De', '"a ""b"" c",d', 'a"b,c"d', '"ab"cd,e', ',', '', '"",x', '"a"",b', 'x,"y', '"' + 'a,' * 50000]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in df.select("i", landing.split_fields(F.col("line")).alias("fields")).collect()}
    assert got == {i: next(csv.reader([line]), []) or [""] for i, line in enumerate(lines)}


def test_staged_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    staged = stage_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    waited = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < waited:
        time.sleep(0.1)
    assert not shuffled() - before and staged.count() == 7


def test_a_held_list_is_joined_without_moving_the_large_table(spark, run_dir, capsys):
    spark.range(200_000).write.parquet(f"{run_dir}/large")
    large, before = spark.read.parquet(f"{run_dir}/large"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        with held(large.where("id % 1000 = 0").distinct()) as listed:
            joined = large.join(listed, "id", "left_anti")
            joined.explain()
            assert "BroadcastHashJoin" in capsys.readouterr().out and joined.count() == 199_800
        assert not listed.is_cached
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tables_are_stored_compressed_with_zstd(spark, run_dir):
    full_refresh(spark.range(10), run_dir, "bronze", "numbers")
    assert glob.glob(f"{run_dir}/bronze/numbers/*/*.zstd.parquet")
