"""Readers never see half a load: refreshes, rejected refreshes and deliveries switch all tables at once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from extract_folders import data_dir
from pyspark.sql import functions as F

from starloom.plans import job_queries, jobs, lasting_keys
from starloom.plans.warehouse import AS_OF, LOADED_AT
from starloom.schemas import LOAD_ORDER
from starloom.sources.tables import Change, full_refresh, read_extracts, read_table


def contents(spark, root, layers=("bronze", "silver", "gold")):
    """All rows of all tables, the load time aside."""
    change = Change(spark, root)
    names = {"bronze": LOAD_ORDER, "silver": LOAD_ORDER, "gold": jobs.GOLD_ORDER}
    return {(layer, name): Counter(map(tuple, change.scan(layer, name).drop("dwh_create_date").collect())) for layer in layers for name in names[layer]}


@pytest.fixture(scope="module")
def delivered(spark):
    """A warehouse before and after a delivery, and after the same delivery again."""
    root = job_queries.new_run_dir(spark, "delivered")
    lines = read_table(spark, data_dir("sf0.001"), "landing_lines")
    job_queries.store_warehouse(spark, data_dir("sf0.001"), root)
    states, new = [contents(spark, root)], []
    for _ in range(2):
        new.append(jobs.apply_delivery(spark, lines, root, AS_OF, LOADED_AT))
        states.append(contents(spark, root))
    return root, lines, states, new


def test_delivery_equals_a_full_load(spark, delivered, run_dir):
    root, lines, (before, after, again), new = delivered
    assert after == again and new == [lines.select("file_name").distinct().count(), 0]
    jobs.ingest_landing_files(spark, lines, run_dir)
    for name in LOAD_ORDER:
        loaded = Change(spark, run_dir).scan("bronze", name).collect()
        assert after["bronze", name] - before["bronze", name] == Counter(map(tuple, loaded))
    full = Change(spark, run_dir)
    jobs.write_silver(full, AS_OF, LOADED_AT, bronze={name: Change(spark, root).scan("bronze", name) for name in LOAD_ORDER})
    jobs.write_gold(full)
    full.publish()
    assert contents(spark, run_dir, ("silver", "gold")) == {k: v for k, v in after.items() if k[0] != "bronze"}


def test_invalid_lines_are_kept_with_their_reason(spark, delivered):
    root, lines, _, _ = delivered
    kept = Change(spark, root).scan("bronze", "quarantined_lines").collect()
    assert kept and all(r.reason and r.line_no > 1 for r in kept)
    listed = Change(spark, root).scan("bronze", "delivered_files").agg(F.sum("data_lines"), F.sum("loaded"), F.sum("quarantined")).first()
    assert listed[0] == lines.where("line_no > 1").count() == listed[1] + listed[2] and listed[2] == len(kept)


def test_rejected_refresh_leaves_the_tables(spark, run_dir):
    bronze = read_extracts(spark, data_dir("sf0.001"))
    assert jobs.guarded_refresh(spark, run_dir, AS_OF, LOADED_AT, bronze).status == "published"
    before = contents(spark, run_dir, ("silver", "gold"))
    twice = bronze | {"crm_prd_info": bronze["crm_prd_info"].union(bronze["crm_prd_info"])}
    result = jobs.guarded_refresh(spark, run_dir, AS_OF, LOADED_AT, twice)
    assert result.status == "rejected" and result.violations == bronze["crm_prd_info"].count()
    assert contents(spark, run_dir, ("silver", "gold")) == before


def test_failed_fact_leaves_the_star(spark, run_dir):
    """Readers by path and by name keep dimensions and fact of one load when the next one fails at the fact."""
    job_queries.publish_gold(spark, data_dir("sf0.001"), run_dir, "failing_")
    job_queries.store_warehouse(spark, data_dir("sf0.001"), run_dir)
    before = contents(spark, run_dir, ("gold",))
    silver = {name: Change(spark, run_dir).scan("silver", name) for name in LOAD_ORDER}
    broken = silver | {"crm_cust_info": silver["crm_cust_info"].where("cst_id % 2 = 0"),
                       "crm_sales_details": silver["crm_sales_details"].withColumn("sls_ord_num", F.raise_error(F.lit("made to fail")).cast("string"))}
    with pytest.raises(jobs.LoadFailed):
        jobs.publish_gold(spark, run_dir, silver=broken, catalog="failing_")
    assert contents(spark, run_dir, ("gold",)) == before
    named = {("gold", n): Counter(map(tuple, spark.table(f"failing_gold.{n}").collect())) for n in jobs.GOLD_ORDER}
    assert named == before


def test_storage_stays_bounded(spark, run_dir):
    for i in range(10):
        full_refresh(spark.range(i + 1), run_dir, "silver", "numbers")
        change = Change(spark, run_dir)
        change.add(spark.range(1), "bronze", "numbers")
        change.publish()
    assert Change(spark, run_dir).scan("silver", "numbers").count() == Change(spark, run_dir).scan("bronze", "numbers").count() == 10
    assert len(os.listdir(f"{run_dir}/silver/numbers")) <= 3


def test_a_file_with_only_a_header_counts(spark, run_dir):
    lines = spark.createDataFrame([("source_erp/loc_a101_1.csv", 1, "cid,cntry"), ("source_erp/loc_a101_2.csv", 1, "cid,cntry"),
                                   ("source_erp/loc_a101_2.csv", 2, "CU-1,DE")], "file_name string, line_no bigint, line string")
    rows = {tuple(r) for r in jobs.ingest_landing_files(spark, lines, run_dir).collect()}
    assert rows == {("source_erp/loc_a101_1.csv", 0, 0, 0), ("source_erp/loc_a101_2.csv", 1, 1, 0)}


def test_keys_last(spark, run_dir):
    """Keys of the first load stay; new members follow in order; a repeated load changes nothing."""
    bronze = read_extracts(spark, data_dir("odd"))
    customers, products = bronze["crm_cust_info"], bronze["crm_prd_info"]
    states = []
    for load, keep in enumerate((F.lit(False), F.col("cst_id") % 3 == 0, F.lit(True), F.lit(True)), 1):
        change = Change(spark, run_dir)
        lasting_keys.extend_keys(change, customers.where(keep), products.where(F.lit(load > 2) | (F.col("prd_id") % 2 == 0)), load)
        change.publish()
        states.append({(r.dimension, r.member): (r.surrogate_key, r.first_load) for r in lasting_keys.key_maps(Change(spark, run_dir)).collect()})
    assert not any(d == "dim_customers" for d, _ in states[0]) and states[1].items() <= states[2].items() and states[2] == states[3]
    for dimension in lasting_keys.KEY_MAPS:
        keys = {m: k for (d, m), k in states[2].items() if d == dimension}
        assert sorted(k for k, _ in keys.values()) == list(range(1, len(keys) + 1))
    ids = {r.cst_id for r in customers.where("cst_id is not null").collect()}
    first, then = (sorted(i for i in ids if (i % 3 == 0) == old) for old in (True, False))
    assert [m for (d, m), _ in sorted(states[2].items(), key=lambda e: e[1]) if d == "dim_customers"] == [str(i) for i in first + then]
    versions = {}
    for r in products.where("prd_key is not null").collect():
        place = (r.prd_start_dt is not None, r.prd_start_dt or 0, r.prd_id)
        versions[r.prd_key] = max(versions.get(r.prd_key, place), place, key=lambda p: (p[0], p[1] if p[0] else 0, p[2]))
    later = [m for (d, m), (_, load) in sorted(states[2].items(), key=lambda e: e[1]) if d == "dim_products" and load == 3]
    order = lambda k: (versions[k][0], versions[k][1].date().toordinal() if versions[k][0] else 0, k[6:], k)
    assert later == sorted(later, key=order)
