"""Joins, keys, gold models and checks on small handmade rows, plus plan shape."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins, quality
from starloom.operators.windows import assign_surrogate_key
from starloom.plans import gold, silver as S
from starloom.schemas import BRONZE

D = dt.date


def ints(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


@pytest.mark.parametrize("parent, null_aware, want", [
    ([1, None], True, []),
    ([1, None], False, [2, None]),
    ([1], True, [2]),
    ([], True, [1, 2]),
])
def test_not_in_semantics(spark, parent, null_aware, want):
    child = ints(spark, [1, 2, None])
    par = ints(spark, parent, "p")
    got = [r[0] for r in joins.unmatched_keys(child, F.col("k"), par, F.col("p"), null_aware).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == want


def test_unmatched_any_key_or_of_not_in(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, "zz"), (None, "a"), (1, None), (2, "b")], "c int, s string")
    ids = ints(spark, [1, 2], "p")
    codes = spark.createDataFrame([("A",), ("B ",)], "code string")
    got = joins.unmatched_any_key(child, [(F.col("c"), ids, F.col("p")),
                                          (F.upper(F.rtrim("s")), codes, F.upper(F.rtrim("code")))])
    assert sorted(tuple(r) for r in got.collect()) == [(3, "zz")]
    with_null = ints(spark, [1, None], "p")
    got = joins.unmatched_any_key(child, [(F.col("c"), with_null, F.col("p")),
                                          (F.upper(F.rtrim("s")), codes, F.upper(F.rtrim("code")))])
    assert sorted(tuple(r) for r in got.collect()) == [(3, "zz")]


def test_semi_join_keeps_each_row_once(spark):
    left = spark.createDataFrame([(1, "p1 "), (2, "P2"), (3, None)], "id int, code string")
    right = spark.createDataFrame([("P1",), ("p1",), ("p2",)], "c string")
    got = joins.matching_keys(left, F.upper(F.rtrim("code")), right, F.upper(F.rtrim("c")))
    assert sorted(r["id"] for r in got.collect()) == [1, 2]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_keys_dense_and_ordered(spark, partitions):
    rows = [(i * 7919 % 1000, f"n{i % 3}") for i in range(1000)] + [(None, "x"), (None, "x"), (5, "dup"), (5, "dup")]
    df = spark.createDataFrame(rows, "id int, name string").repartition(5)
    keyed = assign_surrogate_key(df, "key", [F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()],
                                 partitions=partitions).collect()
    keys = sorted(r["key"] for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    ordered = sorted(keyed, key=lambda r: r["key"])
    pairs = [(r["id"] is not None, r["id"] if r["id"] is not None else 0, r["name"]) for r in ordered]
    assert pairs == sorted(pairs)


def test_customer_ids_number_in_order(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "cst_id bigint")
    got = {r["cst_id"]: r["k"] for r in assign_surrogate_key(df, "k", [F.col("cst_id")]).collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def _silver_set(spark):
    loaded = dt.datetime(2026, 1, 1)
    t = dt.datetime
    cust = spark.createDataFrame([
        (1, "CU1", "A", "A", "S", "M", "1/1/2020"),
        (2, "CU2", "B", "B", "M", None, "1/1/2020"),
        (3, "CU3 ", "C", "C", "S", None, "1/1/2020"),
    ], BRONZE["crm_cust_info"])
    demo = spark.createDataFrame([("NASCU1", D(1980, 1, 1), "F"), ("cu2", D(1990, 1, 1), "F")],
                                 BRONZE["erp_cust_az12"])
    loc = spark.createDataFrame([("CU-1", "us"), ("CU-2", "DE"), ("CU-2", " France")], BRONZE["erp_loc_a101"])
    prd = spark.createDataFrame([(10, "AA-BB-P1", "P", 1, "M", t(2020, 1, 1), None),
                                 (11, "CC-DD-P1", "P", 1, "M", t(2021, 1, 1), None),
                                 (12, "AA-BB-P2", "Q", 1, "T", t(2020, 1, 1), None)], BRONZE["crm_prd_info"])
    cat = spark.createDataFrame([("AA_BB", "Cat A", "Sub", "Yes"), ("ZZ_ZZ", "Unused", "Sub", "No")],
                                BRONZE["erp_px_cat_g1v2"])
    sales = spark.createDataFrame([("SO1", "P1", 1, 20200101, 20200102, 20200103, 10, 1, 10),
                                   ("SO2", "p2 ", 2, 20200101, 20200102, 20200103, 10, 1, 10),
                                   ("SO3", "UNKNOWN", 3, 20200101, 20200102, 20200103, 10, 1, 10),
                                   ("SO4", "P2", 99, 0, 20200102, 20200103, 10, 1, 10)],
                                  BRONZE["crm_sales_details"])
    bronze = {"crm_cust_info": cust, "erp_cust_az12": demo, "erp_loc_a101": loc, "crm_prd_info": prd,
              "erp_px_cat_g1v2": cat, "crm_sales_details": sales}
    return S.build_silver(bronze, D(2026, 1, 1), loaded)


def test_gold_models_traps(spark):
    s = _silver_set(spark)
    g = gold.build_gold(s)
    dims = {}
    for r in g["dim_customers"].collect():
        dims.setdefault(r["customer_id"], []).append(r)
    # CRM gender wins; N/A falls back to ERP; no ERP row gives N/A; a missing location gives NULL country.
    assert dims[1][0]["gender"] == "Male" and dims[1][0]["country"] == "United States"
    assert {r["country"] for r in dims[2]} == {"Germany", " France"} and dims[2][0]["gender"] == "Female"
    assert dims[3][0]["gender"] == "N/A" and dims[3][0]["country"] is None
    assert sorted(r["customer_key"] for rs in dims.values() for r in rs) == [1, 2, 3, 4]
    products = g["dim_products"].collect()
    assert sorted(r["product_key"] for r in products) == [1, 2, 3]
    assert sum(1 for r in products if r["product_number"] == "P1") == 2
    fact = g["fact_sales"].collect()
    by_order = {}
    for r in fact:
        by_order.setdefault(r["order_number"], []).append(r)
    assert len(by_order["SO1"]) == 2
    assert len(by_order["SO2"]) == 2 and by_order["SO2"][0]["product_key"] is not None
    assert by_order["SO3"][0]["product_key"] is None
    assert by_order["SO4"][0]["customer_key"] is None and by_order["SO4"][0]["order_date"] is None
    fanout = {r["prd_key"]: r["rows"] for r in quality.check_join_fanout(
        gold.enriched_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), ["prd_key"]).collect()}
    assert fanout == {"P1": 2}
    missing = quality.check_star_integrity(g["fact_sales"], [(g["dim_products"], "product_key"),
                                                            (g["dim_customers"], "customer_key")])
    assert sorted(r["order_number"] for r in missing.collect()) == ["SO3", "SO4"]
    dup = g["dim_customers"].unionByName(g["dim_customers"].where(F.col("customer_key") == 1))
    assert [tuple(r) for r in quality.check_unique_key(dup, "customer_key").collect()] == [(1, 2)]
    assert quality.check_unique_key(g["dim_customers"], "customer_key").count() == 0


def test_checks_fire_and_pass(spark):
    df = spark.createDataFrame([(" a", 1), ("a ", -1), ("a", None), (None, 0)], "s string, n int")
    assert [r["s"] for r in quality.check_whitespace(df, ["s"]).collect()] == [" a", "a "]
    assert quality.check_whitespace(df.where(F.col("s") == "a"), ["s"]).count() == 0
    assert sorted(r["n"] for r in quality.check_non_negative(df, "n").collect() if r["n"] is not None) == [-1]
    assert quality.check_non_negative(df.where(F.col("n") >= 0), "n").count() == 0
    keys = ints(spark, [1, 1, 2, None])
    got = sorted(((r["k"] is None, r["k"]), r["rows"]) for r in quality.check_primary_key(keys, "k").collect())
    assert got == [((False, 1), 2), ((True, None), 1)]
    assert quality.check_primary_key(ints(spark, [1, 2]), "k").count() == 0
    dates = spark.createDataFrame([(D(2020, 1, 5), D(2020, 1, 4), D(2020, 1, 9)), (D(2020, 1, 5), None, None),
                                   (D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3))], "o date, s date, d date")
    assert quality.check_date_sequence(dates, "o", ["s", "d"]).count() == 1
    raw = ints(spark, [0, 20230231, 32154, -1, 20600101, 18991231, 20200101, None], "v")
    flagged = sorted((r["shown_value"] is None, r["shown_value"] or 0)
                     for r in quality.check_int_dates(raw, ["v"]).collect())
    assert flagged == [(False, -1), (False, 32154), (False, 18991231), (False, 20600101), (True, 0)]


def test_plans_have_no_python_udf_or_nested_loop_joins(spark):
    from extract_folders import data_dir
    from starloom.plans import queries as Q
    for query in (Q.sales_by_country_category, Q.sales_with_unknown_keys, Q.report_customer_behavior,
                  Q.products_without_category, Q.silver_customers):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, (query.__name__, bad)


def test_dedup_aggregates_map_side(spark):
    from extract_folders import data_dir
    from starloom.plans import queries as Q
    plan = Q.silver_customers(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    from extract_folders import data_dir
    from starloom.plans import queries as Q
    plan = Q.check_not_null(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(cst_id)]" in plan
    plan = Q.check_non_negative(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_numbering_without_a_checkpoint_folder(spark, monkeypatch):
    """Many rows, so that range bounds are sampled, and a column outside the sort order."""
    from starloom.operators import windows
    monkeypatch.setattr("starloom.session.checkpoint_dir", lambda spark: None)
    n = 300_000
    df = spark.range(0, n, 1, 8).select(
        (F.col("id") * 7919 % n).alias("id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 999).alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    dense = [F.count("*"), F.countDistinct("k"), F.min("k"), F.max("k")]
    keyed = windows.assign_surrogate_key(df, "k", [F.col("id")])
    assert tuple(keyed.agg(*dense).first()) == (n, n, 1, n)
    for number in (windows.number_within_groups(df, ["g"], [F.col("id")], "k"),
                   windows.rank_within_groups(df, ["g"], ["id"], "k")):
        assert number.groupBy("g").agg(*[c.alias(f"c{i}") for i, c in enumerate(dense)]).where(
            "c0 != c1 or c2 != 1 or c3 != c0").count() == 0


def test_numbering_within_hot_groups(spark):
    from starloom.operators import windows
    # One hot key with a third of the rows, a NULL-key group, exact copies and ordinary keys.
    rows = [(7, i % 50, f"v{i % 3}") for i in range(600)] + [(None, i % 5, "n") for i in range(100)]
    rows += [(k, k % 4, "x") for k in range(1, 400) for _ in range(3)]
    df = spark.createDataFrame(rows, "k int, a int, b string").repartition(6)
    order = [F.col("a").desc_nulls_last(), F.col("b").asc_nulls_last()]
    got = windows.number_within_groups(df, ["k"], order, "n", partitions=8).collect()
    groups: dict = {}
    for r in got:
        groups.setdefault(r["k"], []).append((r["n"], r["a"], r["b"]))
    for k, members in groups.items():
        members.sort()
        assert [m[0] for m in members] == list(range(1, len(members) + 1))
        keys = [(-a, b) for _, a, b in members]
        assert keys == sorted(keys)
    assert len(got) == len(rows)
    spread = windows._positioned(df, [F.col("k").asc_nulls_first()] + order, 8).where("k = 7")
    assert spread.select("_part").distinct().count() > 1


def _hot_group_rows():
    # One hot key with a third of the rows (many ties), a NULL-key group, NULL values and ordinary keys.
    rows = [(7, i % 40 if i % 9 else None, i) for i in range(600)] + [(None, i % 5, 1000 + i) for i in range(100)]
    rows += [(k, (k * i) % 6, 2000 + k * 3 + i) for k in range(1, 400) for i in range(3)]
    return rows


@pytest.mark.parametrize("descending", [True, False])
def test_rank_within_hot_groups_equals_window_rank(spark, descending):
    from pyspark.sql import Window
    from starloom.operators import windows
    df = spark.createDataFrame(_hot_group_rows(), "k int, v int, id int").repartition(6)
    got = windows.rank_within_groups(df, ["k"], ["v"], "r", descending=descending, partitions=8)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(order)).cast("int"))
    assert Counter(got.collect()) == Counter(want.collect())


def test_top_within_hot_groups_equals_window_row_number(spark):
    from pyspark.sql import Window
    from starloom.operators import windows
    df = spark.createDataFrame(_hot_group_rows(), "k int, v int, id int").repartition(6)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    for k in (1, 3, 50):
        got = windows.top_within_groups(df, ["k"], order, k, "p", buckets=8)
        ranked = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("int"))
        assert Counter(got.collect()) == Counter(ranked.where(F.col("p") <= k).collect())
