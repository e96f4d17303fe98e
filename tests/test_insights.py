"""Findings about the data equal plain recomputations over all rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from extract_folders import data_dir
from pyspark.sql import functions as F

from starloom.operators import discovery
from starloom.plans import insights, queries
from starloom.plans.warehouse import star
from starloom.schemas import LOAD_ORDER
from starloom.sources import landing
from starloom.sources.tables import Change, read_extracts, read_table

FOLDERS = ["sf0.001", "odd"]


def upper(text):
    return text.rstrip(" ").upper()


@pytest.mark.parametrize("folder", FOLDERS)
def test_references_equal_all_pairs_of_columns(spark, folder):
    columns = {}
    for table, df in star(spark, data_dir(folder)).silver.items():
        df = df.drop("dwh_create_date")
        rows = df.collect()
        for f in df.schema.fields:
            kind = "whole" if f.dataType.simpleString() in ("int", "bigint") else f.dataType.simpleString()
            values = [upper(r[f.name]) if isinstance(r[f.name], str) else r[f.name] for r in rows]
            present = [v for v in values if v is not None]
            columns[table, f.name] = kind, set(present), len(set(present)) == len(values)
    want = set()
    for (a, (kind, x, x_key)), (b, (other, y, y_key)) in permutations(columns.items(), 2):
        if kind == other and x & y:
            want.add((*a, *b, len(x), len(x & y), len(x & y) / len(x), x_key, y_key))
    rows = [tuple(r) for r in insights.discover_references(spark, data_dir(folder)).collect()]
    assert len(rows) == len(want) and set(rows) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    codes = lambda n: sorted({"".join(rng.choice(list("abc"), rng.integers(0, 7))) for _ in range(n)})
    known, unknown = codes(30), [c for c in codes(80) + ["far from all"] if c]
    unknown = [c for c in unknown if c not in known]
    df = lambda values: spark.createDataFrame([(v,) for v in values], "code string")
    want = set()
    for code in unknown:
        near = {k: edits(code, k) for k in known}
        want |= {(code, k, n) for k, n in near.items() if n == min(near.values()) <= 2}
    assert {tuple(r) for r in discovery.nearest_codes(df(unknown), df(known)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_unknown_product_code_is_listed(spark, folder):
    bronze = read_extracts(spark, data_dir(folder))
    known = {upper(r.prd_key)[6:] for r in bronze["crm_prd_info"].collect() if r.prd_key}
    lines, sales = Counter(), Counter()
    for r in queries.silver_sales(spark, data_dir(folder)).collect():
        code = upper(r.sls_prd_key or "")
        if code and code not in known:
            lines[code] += 1
            sales[code] += r.sls_sales or 0
    rows = insights.suggest_product_codes(spark, data_dir(folder)).collect()
    assert {(r.unknown_code, r.lines, r.total_sales) for r in rows} == {(c, n, sales[c]) for c, n in lines.items()}
    for code in lines:
        near = {k: edits(code, k) for k in known - {""}}
        fewest = min(near.values(), default=9)
        want = {(k, n) for k, n in near.items() if n == fewest} if fewest <= 2 else {(None, None)}
        assert {(r.suggested_code, r.edits) for r in rows if r.unknown_code == code} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_equals_plain_distances(spark, folder):
    stored = {name: df.collect() for name, df in read_extracts(spark, data_dir(folder)).items()}
    parsed = landing.parse_landing_lines(read_table(spark, data_dir(folder), "landing_lines"))
    want = {}
    for name in LOAD_ORDER:
        old, new = stored[name], landing.typed_rows(parsed, name).collect()
        for column in (old and new) and old[0].asDict():
            place = lambda r: (r[column] is not None, r[column].encode() if isinstance(r[column], str) else r[column] or 0)
            x, y = Counter(map(place, old)), Counter(map(place, new))
            seen_x = seen_y = distance = 0
            for value in sorted(x | y, key=lambda v: v if v[0] else (False,)):
                seen_x, seen_y = seen_x + x[value], seen_y + y[value]
                distance = max(distance, abs(seen_x / len(old) - seen_y / len(new)))
            want[name, column] = len(old), len(new), distance
    rows = insights.delivery_drift(spark, data_dir(folder)).collect()
    assert {(r.table_name, r.column_name): (r.stored_rows, r.delivered_rows) for r in rows} == {k: v[:2] for k, v in want.items()}
    for r in rows:
        n, m, distance = want[r.table_name, r.column_name]
        assert abs(r.distance - distance) < 1e-12 and r.drifted == (distance > 1.628 * math.sqrt((n + m) / (n * m)))


def test_drift_of_made_values(spark):
    """A reload of the same rows does not drift; a planted shift does."""
    old = spark.range(3000).select((F.col("id") % 100).alias("even"), F.when(F.col("id") % 3 > 0, F.col("id") / 7).alias("part"))
    assert all(r.distance == 0 and not r.drifted for r in discovery.distribution_drift({"t": old}, {"t": old}).collect())
    moved = {r.column_name: r.drifted for r in discovery.distribution_drift({"t": old}, {"t": old.withColumn("even", F.col("even") + 20)}).collect()}
    assert moved == {"even": True, "part": False}


@pytest.mark.parametrize("find", [discovery.column_references, lambda tables: discovery.distribution_drift(tables, {"t": tables["other"]})])
def test_tables_are_read_once(spark, find):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    table = spark.range(100).select(F.udf(seen, "bigint").asNondeterministic()("id").alias("a"))
    assert find({"t": table, "other": spark.range(50).withColumnRenamed("id", "a")}).count()
    assert read.value == 100


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_reconcile(spark, folder):
    rows = insights.reconcile_sales(spark, data_dir(folder)).collect()
    fact, raw = queries.fact_sales(spark, data_dir(folder)).collect(), read_extracts(spark, data_dir(folder))["crm_sales_details"].collect()
    total, count, unknown = Counter(), Counter(), Counter()
    for r in fact:
        month = r.order_date and r.order_date.replace(day=1)
        count[month] += 1
        total[month] += r.sales_amount or 0
        unknown[month] += (r.sales_amount or 0) * (r.product_key is None or r.customer_key is None)
    assert {r.month_start: (r.fact_rows, r.fact_sales, r.unknown_sales) for r in rows} == {m: (count[m], total[m], unknown[m]) for m in count}
    assert sum(r.raw_lines for r in rows) == len(raw) and sum(r.raw_sales for r in rows) == sum(r.sls_sales or 0 for r in raw)
    assert all(r.raw_sales + r.repaired + r.multiplied == r.fact_sales and r.fact_rows >= r.raw_lines for r in rows)


def test_active_customers(spark):
    bought = defaultdict(set)
    for r in queries.silver_sales(spark, data_dir("sf0.001")).collect():
        if r.sls_order_dt and r.sls_cust_id is not None:
            bought[r.sls_order_dt].add(r.sls_cust_id)
    rows = insights.rolling_active_customers(spark, data_dir("sf0.001")).collect()
    assert {r.day for r in rows} == bought.keys() and len(rows) == len(bought)
    for r in rows[::7]:
        for days, estimate in ((30, r.customers_30_days), (365, r.customers_365_days)):
            exact = len(set().union(*[bought[d] for d in (r.day - dt.timedelta(i) for i in range(days)) if d in bought]))
            assert abs(estimate - exact) <= 0.05 * exact


def test_late_and_repeated_lines_join_their_day(spark, run_dir):
    lines = spark.range(4000).select(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 10).cast("int")).alias("sls_order_dt"), F.col("id").alias("sls_cust_id"))
    change = Change(spark, run_dir)
    for part in (lines.where("sls_cust_id % 2 = 0"), lines, lines.limit(50)):
        insights.add_daily_customers(change, part)
    daily = change.scan("gold", "daily_customers")
    assert daily.count() == 10
    for last, exact in (("2024-01-05", 2000), ("2030-01-01", 4000), ("2023-01-01", 0)):
        assert abs(insights.customers_in(daily, "2023-01-01", last).first().customers - exact) <= 0.05 * exact


def plain_cuts(values, least=6):
    """The best cuts among all ways to cut a short series."""
    n, price = len(values), 3 * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2

    def ways(start):
        yield [start]
        for cut in range(start + least, n - least + 1):
            yield from ([start, *rest] for rest in ways(cut))

    cost = lambda cuts: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, [*cuts[1:], n]))
    scored = [(cost(c), len(c), c) for c in ways(0)]
    lowest = min(s[0] for s in scored)
    return min((s[1:] for s in scored if s[0] <= lowest + 1e-9 * abs(lowest)), default=None)[1]


def test_cuts_equal_full_search():
    rng = np.random.default_rng(3)
    for i in range(150):
        values = rng.integers(0, 4 if i % 2 else 1000, rng.integers(12, 31)).astype(float)
        values[rng.integers(len(values)):] += rng.choice([0, 5, 3000])
        assert insights.cut_levels(values) == plain_cuts(values)
    assert insights.cut_levels(np.full(40, 1e9)) == insights.cut_levels(np.zeros(11)) == insights.cut_levels(np.ones(1)) == [0]
    assert insights.cut_levels(np.repeat([100.0, 900.0, 200.0], 12)) == [0, 12, 24]


def test_levels_cover_each_series(spark):
    rows = insights.sales_level_changes(spark, data_dir("odd")).collect()
    sales = defaultdict(Counter)
    for r in queries.silver_sales(spark, data_dir("odd")).collect():
        if r.sls_order_dt and r.sls_prd_key is not None:
            sales[upper(r.sls_prd_key)][r.sls_order_dt.year * 12 + r.sls_order_dt.month - 1] += r.sls_sales or 0
    last, number = max(max(s) for s in sales.values()), lambda d: d.year * 12 + d.month - 1
    assert {r["product"] for r in rows} == sales.keys()
    for product, months in sales.items():
        runs, at, before = sorted((r for r in rows if r["product"] == product), key=lambda r: r.from_month), min(months), None
        for r in runs:
            assert number(r.from_month) == at and number(r.to_month) - at + 1 == r.months
            mean = sum(months[m] for m in range(at, at + r.months)) / r.months
            assert abs(r.mean_sales - mean) < 1e-6 and (r.change is None if before is None else abs(r.change - (mean - before)) < 1e-6)
            at, before = at + r.months, mean
        assert at == last + 1
