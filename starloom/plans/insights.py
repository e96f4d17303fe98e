"""Named queries that find out things about the data: references, likely codes, drift, sales levels, active customers.

Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import functions as X
from starloom.operators import discovery
from starloom.plans.gold import fact_sales
from starloom.plans.silver import silver_sales
from starloom.plans.warehouse import LOADED_AT, star
from starloom.schemas import LOAD_ORDER
from starloom.session import new_run_dir, stage_table
from starloom.sources import landing
from starloom.sources.tables import Change, read_extract, read_extracts, read_table


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the silver tables are keys and which refer to others."""
    return discovery.column_references({name: df.drop("dwh_create_date") for name, df in star(spark, data_dir).silver.items()})


def _code(column: str) -> Column:
    return X.match_key(F.col(column))


def suggest_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with an unknown product code: the known codes it was probably meant to be, and the sales at stake."""
    products = read_extract(spark, data_dir, "crm_prd_info")
    known = products.select(X.match_key(X.product_code(F.col("prd_key"))).alias("code")).where("code <> ''").distinct()
    sales = silver_sales(read_extract(spark, data_dir, "crm_sales_details"), LOADED_AT)
    unknown = stage_table(sales.groupBy(_code("sls_prd_key").alias("code")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("total_sales")).where("code <> ''").join(known, "code", "left_anti"), "unknown_codes")
    return unknown.join(discovery.nearest_codes(unknown, known), "code", "left").select(
        F.col("code").alias("unknown_code"), F.col("suggested").alias("suggested_code"), "edits", "lines", "total_sales")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: whether the valid lines of ``landing_lines`` are distributed differently from the extracts."""
    parsed = stage_table(landing.parse_landing_lines(read_table(spark, data_dir, "landing_lines")).where("valid"), "delivered_lines")
    return discovery.distribution_drift(read_extracts(spark, data_dir), {name: landing.typed_rows(parsed, name) for name in LOAD_ORDER})


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines and amounts per order month from the raw extract to the star schema.

    ``repaired`` is what cleansing changed, ``multiplied`` what several matching dimension rows added,
    ``unknown_sales`` the amount of fact rows without product or customer.
    """
    st = star(spark, data_dir)
    month = lambda date: F.trunc(date, "month").alias("month_start")
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)
    raw = st.bronze["crm_sales_details"]
    amounts = raw.select(month(X.parse_int_date(F.col("sls_order_dt"))), "sls_sales",
                         X.repaired_sales(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")).alias("cleansed"))
    lines = amounts.groupBy("month_start").agg(F.count("*").alias("raw_lines"), total("sls_sales", "raw_sales"), total("cleansed", "silver_sales"))
    known = fact_sales(st.silver["crm_sales_details"], st.product_rows.withColumn("product", F.lit(1)),
                       st.customer_rows.withColumn("customer", F.lit(1)), ("product",), ("customer",))
    unknown = F.when(F.col("product").isNull() | F.col("customer").isNull(), F.col("sales_amount"))
    fact = known.groupBy(month("order_date")).agg(F.count("*").alias("fact_rows"), total("sales_amount", "fact_sales"), total(unknown, "unknown_sales")) \
        .withColumnRenamed("month_start", "fact_month")
    return lines.join(fact, F.col("month_start").eqNullSafe(F.col("fact_month"))).select(
        "month_start", "raw_lines", "raw_sales", (F.col("silver_sales") - F.col("raw_sales")).alias("repaired"), "fact_rows", "fact_sales",
        (F.col("fact_sales") - F.col("silver_sales")).alias("multiplied"), "unknown_sales")


# ---------------------------------------------------------------- active customers

#: Sketches have 2 to this power registers; their estimates are off by 0.8% typically, and by 5% next to never.
SKETCH_SIZE = 14


def add_daily_customers(change: Change, sales: DataFrame) -> None:
    """Add silver sales lines to gold table ``daily_customers``: a sketch of the distinct customers of each order day.

    Days of earlier additions are merged, so late lines count on their day and repeated ones change nothing.
    """
    bought = sales.where("sls_order_dt is not null and sls_cust_id is not null")
    days = bought.groupBy(F.col("sls_order_dt").alias("day")).agg(F.hll_sketch_agg("sls_cust_id", F.lit(SKETCH_SIZE)).alias("customers"))
    if change.has("gold", "daily_customers"):
        days = change.scan("gold", "daily_customers").union(days).groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    change.replace(days, "gold", "daily_customers")


def customers_in(daily: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of distinct customers from day ``first`` to day ``last``, from the daily sketches."""
    chosen = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def rolling_customers(daily: DataFrame, lengths: tuple[int, ...] = (30, 365)) -> DataFrame:
    """For each day of ``daily``, the distinct customers of the last so many days, as ``customers_<length>_days``.

    A union may count a day twice, so any range is the union of two
    overlapping blocks of days whose length is a power of two; each such block is
    the union of two shorter ones.  All calendar days from the first on take part, in one
    task, as they are few.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    either = lambda a, b: F.coalesce(F.hll_union(a, b), a, b)
    earlier = lambda column, n: F.lag(column, n).over(Window.orderBy("day"))
    blocks = days.withColumnRenamed("customers", "last_1")
    size = 1
    while size * 2 <= max(lengths):
        blocks = blocks.withColumn(f"last_{size * 2}", either(F.col(f"last_{size}"), earlier(f"last_{size}", size)))
        size *= 2
    for n in lengths:
        size = 1 << n.bit_length() - 1
        both = either(F.col(f"last_{size}"), earlier(f"last_{size}", n - size)) if n > size else F.col(f"last_{size}")
        blocks = blocks.withColumn(f"customers_{n}_days", F.hll_sketch_estimate(both).cast("double"))
    return blocks.select("day", *[f"customers_{n}_days" for n in lengths]).join(daily.select("day"), "day", "left_semi")


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the last 30 and 365 days, from stored daily sketches."""
    change = Change(spark, new_run_dir(spark, "daily-customers"))
    add_daily_customers(change, silver_sales(read_extract(spark, data_dir, "crm_sales_details"), LOADED_AT))
    change.publish()
    return rolling_customers(change.scan("gold", "daily_customers"))


# ---------------------------------------------------------------- sales levels

#: Fewest months of one level, and the price of each level in units of the month-to-month variance times ln(months).
LEAST_MONTHS, LEVEL_COST = 6, 3.0


def cut_levels(values: np.ndarray, least: int = LEAST_MONTHS, cost: float = LEVEL_COST) -> list[int]:
    """The first places of the runs into which a series is best cut.

    Least is the sum over runs of squared deviations from their mean, plus a price per
    run.  Sums within a relative 1e-9 tie: then the fewest runs win, then the earliest cuts.  The best cuts up to
    each place build on those up to earlier places.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()  # smaller numbers lose less in the squares
    price = cost * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values ** 2))
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(least, n + 1):
        found = None
        for start in sorted(s for s in best if end - s >= least):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            total, cuts = best[start][0] + max(0.0, spread) + price, [*best[start][1], start]
            if found is None or total < found[0] - 1e-9 * abs(found[0]) or (
                    total <= found[0] + 1e-9 * abs(found[0]) and (len(cuts), cuts) < (len(found[1]), found[1])):
                found = total, cuts
        best[end] = found
    return best[n][1]


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    """The runs of one product's months."""
    series = series.sort_values("month")
    values = series["sales"].to_numpy(float)
    starts = cut_levels(values)
    ends = [*starts[1:], len(values)]
    means = [values[a:b].mean() for a, b in zip(starts, ends)]
    months = series["month"].to_numpy()
    return pd.DataFrame({"product": series["product"].iloc[0], "from_month": months[starts], "to_month": months[[e - 1 for e in ends]],
                         "months": [b - a for a, b in zip(starts, ends)], "mean_sales": means,
                         "change": [None, *np.diff(means)]}).astype({"change": "float64"})


def sales_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months in which a product's sales kept a level, and by how much they changed from the run before.

    Lines become one row per product and month before a product's months, which the calendar bounds, meet in a task.
    """
    sales = silver_sales(read_extract(spark, data_dir, "crm_sales_details"), LOADED_AT)
    monthly = stage_table(sales.where("sls_order_dt is not null and sls_prd_key is not null").groupBy(
        _code("sls_prd_key").alias("product"), F.trunc("sls_order_dt", "month").alias("month")).agg(
            F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales")), "monthly_sales")
    last = monthly.agg(F.max("month").alias("last"))  # one row
    spans = monthly.groupBy("product").agg(F.min("month").alias("first")).join(F.broadcast(last))
    months = spans.select("product", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    series = months.join(monthly, ["product", "month"], "left").fillna(0, ["sales"])
    return series.groupBy("product").applyInPandas(
        _levels, "product string, from_month date, to_month date, months int, mean_sales double, change double")
