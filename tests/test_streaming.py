"""Streaming jobs: several micro-batches and a restart equal the batch models."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from extract_folders import data_dir
from starloom.plans import silver as S
from starloom.plans.queries import silver_customers
from starloom.plans.silver import CUSTOMER_TIEBREAK, cleanse_customer_columns
from starloom.sources import landing, tables
from starloom.sources.tables import read_extract, read_table, releases, scan_table
from starloom.streaming import jobs


def split_into_files(df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` Parquet files, one per part of a hash split (made-up arrival batches)."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{start + i:03d}"))


def rows(df, drop=("dwh_create_date",)) -> Counter:
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_sales_ingest_batches_and_restart(spark, run_dir):
    sales = read_extract(spark, data_dir("sf0.001"), "crm_sales_details")
    source, sink, cp = (os.path.join(run_dir, x) for x in ("in", "out", "cp"))
    first, second = sales.randomSplit([0.5, 0.5], seed=7)
    split_into_files(first, source, 2)
    jobs.run_once(jobs.start_sales_ingest(spark, source + "/*", sink, cp, max_files=1))
    split_into_files(second, source, 2, start=2)
    jobs.run_once(jobs.start_sales_ingest(spark, source + "/*", sink, cp, max_files=1))
    jobs.run_once(jobs.start_sales_ingest(spark, source + "/*", sink, cp, max_files=1))
    got = spark.read.parquet(sink)
    assert rows(got) == rows(S.silver_sales(sales))
    assert got.where(F.col("dwh_create_date").isNull()).count() == 0


@pytest.mark.parametrize("most_folders", [20, 2])
def test_monthly_sales_stream_equals_batch(spark, run_dir, monkeypatch, most_folders):
    monkeypatch.setattr(tables, "MOST_FOLDERS", most_folders)
    sales = read_extract(spark, data_dir("odd"), "crm_sales_details")
    source, changes, cp = (os.path.join(run_dir, x) for x in ("in", "changes", "cp"))
    split_into_files(sales, source, 3)
    jobs.run_once(jobs.start_monthly_sales(spark, source + "/*", changes, cp, max_files=1))
    jobs.run_once(jobs.start_monthly_sales(spark, source + "/*", changes, cp, max_files=1))
    got = jobs.monthly_sales(spark, changes)
    lines = S.silver_sales(sales).where(F.col("sls_order_dt").isNotNull())
    want = lines.groupBy(F.trunc("sls_order_dt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count_distinct("sls_ord_num").alias("orders"))
    assert rows(got, ()) == rows(want, ())
    assert scan_table(spark, changes, "silver", "order_months").select("batch_id").distinct().count() == 3
    assert len(releases(spark, changes)[0].tables["silver/order_months"]) == min(3, most_folders)


def test_landing_stream_counts_equal_batch(spark, run_dir):
    lines = read_table(spark, data_dir("odd"), "landing_lines")
    source, root, cp = (os.path.join(run_dir, x) for x in ("in", "wh", "cp"))
    split_into_files(lines, source, 3)
    jobs.run_once(jobs.start_landing_ingest(spark, source + "/*", root, cp, max_files=1))
    jobs.run_once(jobs.start_landing_ingest(spark, source + "/*", root, cp, max_files=1))
    got = jobs.landing_stream_counts(spark, root)
    assert rows(got, ()) == rows(landing.landing_counts(landing.parse_landing_lines(lines)), ())
    loaded = sum(spark.read.parquet(f"{root}/bronze/{t}").count() for t in landing.KIND_TABLES.values())
    assert loaded == got.agg(F.sum("loaded")).first()[0]


def test_customer_upsert_any_split_equals_silver(spark, run_dir):
    customers = read_extract(spark, data_dir("odd"), "crm_cust_info")
    want = rows(silver_customers(spark, data_dir("odd")))
    for parts, seed in ((1, 1), (4, 2)):
        source, changes, cp = (os.path.join(run_dir, f"{x}{parts}") for x in ("in", "changes", "cp"))
        split_into_files(customers.orderBy(F.rand(seed)), source, parts)
        jobs.run_once(jobs.start_customer_upsert(spark, source + "/*", changes, cp, max_files=1))
        assert rows(jobs.current_customers(spark, changes)) == want


def test_only_changes_move_the_stamp(spark, run_dir):
    def record(id, name, created):
        return (id, f"CU{id}", name, "x", "M", "F", created)

    def merged(*records):
        jobs.merge_customers(spark.createDataFrame(list(records), read_extract(spark, data_dir("odd"), "crm_cust_info").schema), run_dir)
        return {r.cst_id: (r.cst_firstname, r.dwh_create_date) for r in jobs.current_customers(spark, run_dir).collect()}

    first = merged(record(1, "new", "02/01/2024"), record(2, "two", "01/01/2024"), record(None, "none", "01/01/2024"))
    assert set(first) == {1, 2}
    assert merged(record(1, "old", "01/01/2024"), record(2, "two", "01/01/2024")) == first
    last = merged(record(1, "newer", "03/01/2024"))
    assert last[2] == first[2] and last[1][0] == "newer" and last[1][1] > first[1][1]


def plain_history(records):
    """Versions per customer, oldest first, from all records at once."""
    versions = {}
    for r in records:
        if r.cst_id is not None:
            recency = (r.created is None, -r.created.toordinal() if r.created else 0)
            place = recency + tuple((v is None, v or "") for v in r.raw)
            cleansed = tuple(r)[:7]
            versions.setdefault(r.cst_id, {})[cleansed] = min(place, versions.get(r.cst_id, {}).get(cleansed, place))
    for found in versions.values():
        ordered = sorted(found, key=found.get, reverse=True)
        for i, v in enumerate(ordered):
            after = ordered[i + 1][6] if i + 1 < len(ordered) else None
            yield (v[0], i + 1, *v[1:], after, i + 1 == len(ordered))


def test_customer_history_any_split(spark, run_dir):
    customers = read_extract(spark, data_dir("odd"), "crm_cust_info")
    raw = customers.withColumn("raw", F.struct(*CUSTOMER_TIEBREAK))
    cleansed = cleanse_customer_columns(raw, None, keep=("raw",)).withColumn("created", F.col("cst_create_date")).drop("dwh_create_date")
    want = Counter(plain_history(cleansed.collect()))
    assert max(v[1] for v in want) > 1
    for parts, seed in ((1, 1), (4, 2)):
        source, root, cp = (os.path.join(run_dir, f"{x}{parts}") for x in ("in", "history", "cp"))
        split_into_files(customers.orderBy(F.rand(seed)), source, parts)
        for _ in range(2):  # a restart finds nothing new
            jobs.run_once(jobs.start_customer_history(spark, source + "/*", root, cp, max_files=1))
        history = jobs.customer_history(spark, root)
        assert Counter(map(tuple, history.drop("dwh_create_date").collect())) == want
    current = history.where("is_current").drop("version_no", "valid_to", "is_current")
    assert rows(current) == rows(silver_customers(spark, data_dir("odd")))


def test_a_small_batch_rewrites_few_parts(spark, run_dir):
    customers = read_extract(spark, data_dir("sf0.001"), "crm_cust_info")
    jobs.merge_customers(customers, run_dir)
    before = set(releases(spark, run_dir)[0].tables["silver/crm_cust_info"])
    jobs.merge_customers(customers.where("cst_id is not null").limit(1), run_dir)
    after = set(releases(spark, run_dir)[0].tables["silver/crm_cust_info"])
    assert len(before) == len(after) == jobs.CUSTOMER_PARTS and len(before - after) == 1
