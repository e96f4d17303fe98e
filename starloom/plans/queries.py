"""Named warehouse queries over a folder of extract tables.

Every function takes ``(spark, data_dir)``, reads the extracts stored in
``data_dir`` as Parquet (``crm_cust_info.parquet`` and so on), and returns a
lazy DataFrame.  They cover the cleansing rules, the star schema, the quality
checks run after each load, and the reports built on top.  The reference day
for date rules is :data:`AS_OF`; silver rows carry :data:`LOADED_AT` as their
load stamp so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import functions as X
from starloom.operators import aggregate, joins, quality
from starloom.operators.cleanse import preview_changes as preview
from starloom.operators.windows import (assign_surrogate_key, derive_end_dates, rank_by_recency, top_within_groups)
from starloom.plans import silver as S
from starloom.plans.gold import enriched_customers, enriched_products, resolved_gender
from starloom.plans.gold import fact_sales as gold_fact_sales
from starloom.plans.warehouse import AS_OF, LOADED_AT, star
from starloom.sources.tables import read_extract, read_extracts

# Birth dates before this day are reported as implausible.
EARLIEST_BIRTH = dt.date(1924, 1, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


# ---------------------------------------------------------------- silver models

def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM customers, one row per customer id."""
    return S.silver_customers(read_extract(spark, data_dir, "crm_cust_info"), LOADED_AT)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM product versions with derived validity periods."""
    return S.silver_products(read_extract(spark, data_dir, "crm_prd_info"), LOADED_AT)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM sales lines with parsed dates and repaired measures."""
    return S.silver_sales(read_extract(spark, data_dir, "crm_sales_details"), LOADED_AT)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ERP demographics."""
    return S.silver_demographics(read_extract(spark, data_dir, "erp_cust_az12"), AS_OF, LOADED_AT)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ERP locations."""
    return S.silver_locations(read_extract(spark, data_dir, "erp_loc_a101"), LOADED_AT)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP categories with their load stamp."""
    return S.silver_categories(read_extract(spark, data_dir, "erp_px_cat_g1v2"), LOADED_AT)


# ---------------------------------------------------------------- gold models

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension."""
    return star(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension."""
    return star(spark, data_dir).dim_products


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact."""
    return star(spark, data_dir).fact_sales()


def sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales amount and line count per customer country and product category.

    Country and category ride along the fact's own dimension lookups, so the
    fact is joined once per dimension, and since no key is shown the
    dimensions are joined unnumbered; the grouping then aggregates map-side.
    """
    fact = star(spark, data_dir).fact_lines(("category",), ("country",))
    return fact.groupBy("country", "category").agg(
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
        F.count(F.lit(1)).alias("line_count"))


# ---------------------------------------------------------------- cleansing rules on their own

def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CRM customer records deduplicated to the newest record per id."""
    return S.latest_customer_records(read_extract(spark, data_dir, "crm_cust_info"))


def rank_by_recency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CRM customer record with its position from newest to oldest within its id."""
    bronze = read_extract(spark, data_dir, "crm_cust_info")
    ranked = rank_by_recency(bronze, ["cst_id"], X.parse_dmy(F.col("cst_create_date")), S.CUSTOMER_TIEBREAK)
    return ranked.withColumn("recency_rank", F.col("recency_rank").cast("int"))


def derive_end_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product version's end date, taken from the next version's start."""
    bronze = read_extract(spark, data_dir, "crm_prd_info")
    ended = derive_end_dates(bronze, ["prd_key"], "prd_start_dt", "derived_end_dt", ["prd_id"], gap_days=0)
    return ended.select("prd_id", "prd_key", "prd_start_dt", "derived_end_dt")


def assign_surrogate_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..N keys for deduplicated customers in customer id order."""
    customers = silver_customers(spark, data_dir).select("cst_id")
    return assign_surrogate_key(customers, "customer_key", [F.col("cst_id").asc()]).select(
        "cst_id", "customer_key")


def parse_dmy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct day-first date text of the CRM extracts and the date it names."""
    cust = read_extract(spark, data_dir, "crm_cust_info").select(
        F.lit("cst_create_date").alias("column_name"), F.col("cst_create_date").alias("raw_text"))
    prd = read_extract(spark, data_dir, "crm_prd_info").select(
        F.lit("prd_end_dt").alias("column_name"), F.col("prd_end_dt").alias("raw_text"))
    texts = cust.unionByName(prd).where(F.col("raw_text").isNotNull())
    counted = texts.groupBy("column_name", "raw_text").agg(_rows())
    return counted.select("column_name", "raw_text", X.parse_dmy(F.col("raw_text")).alias("parsed"), "rows")


def parse_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct yyyyMMdd value of the sales dates and the date it spells."""
    sales = read_extract(spark, data_dir, "crm_sales_details")
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    long = sales.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])))
    counted = long.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(_rows())
    return counted.select("column_name", "raw_value", X.parse_int_date(F.col("raw_value")).alias("parsed"), "rows")


def repair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw (amount, quantity, price) triple with its repaired amount and price."""
    sales = read_extract(spark, data_dir, "crm_sales_details")
    triples = sales.groupBy("sls_sales", "sls_quantity", "sls_price").agg(_rows())
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return triples.select("sls_sales", "sls_quantity", "sls_price",
                          X.repaired_sales(s, q, p).alias("sales_out"),
                          X.repaired_price(s, q, p).alias("price_out"), "rows")


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw code of the CRM and ERP code columns with its decoded label."""
    specs = [("crm_cust_info", "cst_marital_status", lambda c: X.decode(c, X.MARITAL_STATUS)),
             ("crm_cust_info", "cst_gndr", lambda c: X.decode(c, X.CRM_GENDER)),
             ("crm_prd_info", "prd_line", lambda c: X.decode(c, X.PRODUCT_LINE)),
             ("erp_cust_az12", "gen", lambda c: X.decode_synonyms(c, X.ERP_GENDER))]
    frames = []
    for table, col, rule in specs:
        counted = read_extract(spark, data_dir, table).groupBy(F.col(col).alias("raw_value")).agg(_rows())
        frames.append(counted.select(F.lit(col).alias("column_name"), "raw_value",
                                     rule(F.col("raw_value")).alias("decoded"), "rows"))
    return _union(frames)


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw country value of ERP locations with its standard name."""
    counted = read_extract(spark, data_dir, "erp_loc_a101").groupBy(F.col("cntry").alias("raw_value")).agg(_rows())
    return counted.select("raw_value", X.standardize(F.col("raw_value"), X.COUNTRY_ALIASES).alias("standardized"),
                          "rows")


def align_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ERP ids match a CRM customer number as stored and after cleaning."""
    ex = read_extracts(spark, data_dir)
    numbers = ex["crm_cust_info"].where(F.col("cst_id").isNotNull()).select("cst_key").distinct()
    raw = numbers.select(F.col("cst_key").alias("_raw"), F.lit(True).alias("_raw_hit"))
    clean = numbers.select(X.match_key(F.col("cst_key")).alias("_clean"), F.lit(True).alias("_clean_hit")) \
        .distinct()
    frames = []
    for table, cleaner in (("erp_cust_az12", S.clean_demographics_id), ("erp_loc_a101", S.clean_location_id)):
        erp = ex[table].select("cid")
        hits = erp.join(raw, F.col("cid") == F.col("_raw"), "left") \
            .join(clean, X.match_key(cleaner(F.col("cid"))) == F.col("_clean"), "left")
        frames.append(hits.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_raw_hit").isNotNull()).alias("matched_raw"),
            F.count_if(F.col("_clean_hit").isNotNull()).alias("matched_clean"),
        ).select(F.lit(table).alias("table_name"), "rows", "matched_raw", "matched_clean"))
    return _union(frames)


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new values of the customer cleansing rules, changed values only."""
    bronze = read_extract(spark, data_dir, "crm_cust_info")
    rules = {
        "cst_firstname": F.trim(F.col("cst_firstname")),
        "cst_lastname": F.trim(F.col("cst_lastname")),
        "cst_marital_status": X.decode(F.col("cst_marital_status"), X.MARITAL_STATUS),
        "cst_gndr": X.decode(F.col("cst_gndr"), X.CRM_GENDER),
        "cst_create_date": F.date_format(X.parse_dmy(F.col("cst_create_date")), "yyyy-MM-dd"),
    }
    return preview(bronze, rules)


# ---------------------------------------------------------------- domains and key profiles

def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value domains of the code and label columns, with row counts."""
    ex = read_extracts(spark, data_dir)
    specs = {
        "crm_cust_info": {"cst_gndr": F.col("cst_gndr"), "cst_marital_status": F.col("cst_marital_status")},
        "crm_prd_info": {"prd_line": F.col("prd_line"), "cat_id": X.category_id(F.col("prd_key"))},
        "erp_cust_az12": {"gen": F.col("gen")},
        "erp_loc_a101": {"cntry": F.col("cntry")},
        "erp_px_cat_g1v2": {"cat": F.col("cat"), "subcat": F.col("subcat"), "maintenance": F.col("maintenance")},
    }
    frames = []
    for table, cols in specs.items():
        long = ex[table].select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"))
            for name, expr in cols.items()])))
        frames.append(long.groupBy("column_name", "value").agg(_rows())
                      .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return _union(frames)


def distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (marital status, gender) code pairs of CRM customers, with row counts."""
    return aggregate.distinct_combinations(read_extract(spark, data_dir, "crm_cust_info"),
                                           ["cst_marital_status", "cst_gndr"])


def repeated_sales_lines(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Groups of fully identical sales lines delivered at least ``min_count`` times.

    Equal lines are brought together before they are counted: as most lines differ, counting
    them where they are read would only hold all lines of a file part in memory.
    """
    sales = read_extract(spark, data_dir, "crm_sales_details")
    return aggregate.count_by_key(sales.repartition(*sales.columns), sales.columns, min_count, out="copies")


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value domains of the five cleansed code columns, with row counts."""
    silver = star(spark, data_dir).silver
    specs = [("crm_cust_info", "cst_marital_status"), ("crm_prd_info", "prd_line"),
             ("erp_cust_az12", "gen"), ("erp_loc_a101", "cntry"), ("erp_px_cat_g1v2", "maintenance")]
    return _union([quality.profile_domains(silver[t], [c]) for t, c in specs])


# ---------------------------------------------------------------- silver quality checks

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL business keys of raw customers and products, with counts."""
    frames = []
    for table, key in (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id")):
        bad = quality.check_primary_key(read_extract(spark, data_dir, table), key)
        frames.append(bad.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                                 "rows"))
    return _union(frames)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer records without a customer id."""
    return quality.check_not_null(read_extract(spark, data_dir, "crm_cust_info"), ["cst_id"])


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values with a leading or trailing space in columns meant to be clean."""
    specs = {"crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname"],
             "crm_prd_info": ["prd_nm"],
             "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"]}
    return _union([quality.whitespace_values(read_extract(spark, data_dir, t), cols)
                   .select(F.lit(t).alias("table_name"), "column_name", "value", "rows")
                   for t, cols in specs.items()])


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product versions whose cost is missing or negative."""
    return quality.check_non_negative(read_extract(spark, data_dir, "crm_prd_info"), "prd_cost") \
        .select("prd_id", "prd_key", "prd_cost")


def check_period_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions ending before they start, in the raw extract and after derivation."""
    bronze = read_extract(spark, data_dir, "crm_prd_info")
    derived = derive_end_dates(bronze, ["prd_key"], "prd_start_dt", "_silver_end", ["prd_id"])
    periods = derived.select("prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"),
                             X.parse_dmy(F.col("prd_end_dt")).alias("_bronze_end"), "_silver_end")
    frames = [quality.check_period_order(periods.withColumn("end_date", F.col(end)), "start_date", "end_date")
              .select(F.lit(layer).alias("layer"), "prd_id", "prd_key", "start_date", "end_date")
              for layer, end in (("bronze", "_bronze_end"), ("silver", "_silver_end"))]
    return _union(frames)


def check_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed sales lines ordered after they ship or fall due."""
    sales = silver_sales(spark, data_dir)
    return quality.check_date_sequence(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yyyyMMdd sales dates that are not positive, not 8 long, or outside 1900-2050."""
    sales = read_extract(spark, data_dir, "crm_sales_details")
    return quality.check_int_dates(sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleansed birth dates before 1924 or after the reference day."""
    return quality.check_date_range(silver_demographics(spark, data_dir), "bdate", EARLIEST_BIRTH, AS_OF)


def check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inconsistent, missing or non-positive measure triples of cleansed sales."""
    return quality.check_measures(silver_sales(spark, data_dir))


def _fanout_joins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    silver = star(spark, data_dir).silver
    customers = enriched_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = enriched_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return customers, products


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys that repeat after the dimension enrichment joins."""
    customers, products = _fanout_joins(spark, data_dir)
    cust = quality.check_join_fanout(customers, ["cst_id"]).select(
        F.lit("customers").alias("dimension"), F.col("cst_id").cast("string").alias("business_key"), "rows")
    prod = quality.check_join_fanout(products, ["prd_key"]).select(
        F.lit("products").alias("dimension"), F.col("prd_key").alias("business_key"), "rows")
    return cust.unionByName(prod)


def profile_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CRM and ERP gender pairs with the gender the dimension resolves."""
    silver = star(spark, data_dir).silver
    demo = silver["erp_cust_az12"].select(X.match_key(F.col("cid")).alias("_k"), F.col("gen").alias("erp_gender"))
    joined = silver["crm_cust_info"].join(demo, X.match_key(F.col("cst_key")) == F.col("_k"), "left") \
        .select(F.col("cst_gndr").alias("crm_gender"), "erp_gender")
    return quality.profile_source_conflicts(joined, "crm_gender", "erp_gender",
                                            resolved_gender("crm_gender", "erp_gender"))


# ---------------------------------------------------------------- referential checks

def products_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions whose product code occurs in at least one sales line."""
    ex = read_extracts(spark, data_dir)
    products = ex["crm_prd_info"].select("prd_id", "prd_key", X.product_code(F.col("prd_key")).alias("product_code"))
    return joins.matching_keys(products, X.match_key(F.col("product_code")), ex["crm_sales_details"],
                               X.match_key(F.col("sls_prd_key")))


def products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions whose category id is NOT IN the ERP category list."""
    ex = read_extracts(spark, data_dir)
    products = ex["crm_prd_info"].select("prd_id", "prd_key", X.category_id(F.col("prd_key")).alias("cat_id"))
    return joins.unmatched_keys(products, X.match_key(F.col("cat_id")), ex["erp_px_cat_g1v2"],
                                X.match_key(F.col("id")))


def demographics_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP demographics whose cleaned id is NOT IN the CRM customer numbers."""
    ex = read_extracts(spark, data_dir)
    demo = ex["erp_cust_az12"].select("cid", S.clean_demographics_id(F.col("cid")).alias("clean_cid"), "bdate", "gen")
    parents = S.latest_customer_records(ex["crm_cust_info"])
    return joins.unmatched_keys(demo, X.match_key(F.col("clean_cid")), parents, X.match_key(F.col("cst_key")))


def locations_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP locations whose cleaned id is NOT IN the CRM customer numbers."""
    ex = read_extracts(spark, data_dir)
    loc = ex["erp_loc_a101"].select("cid", S.clean_location_id(F.col("cid")).alias("clean_cid"), "cntry")
    parents = S.latest_customer_records(ex["crm_cust_info"])
    return joins.unmatched_keys(loc, X.match_key(F.col("clean_cid")), parents, X.match_key(F.col("cst_key")))


def categories_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP categories NOT IN the category ids of any product version."""
    ex = read_extracts(spark, data_dir)
    parents = ex["crm_prd_info"].select(X.category_id(F.col("prd_key")).alias("cat_id"))
    return joins.unmatched_keys(ex["erp_px_cat_g1v2"], X.match_key(F.col("id")), parents,
                                X.match_key(F.col("cat_id")))


def sales_with_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose product code or customer id is NOT IN the cleansed CRM tables.

    Customers grow with the sales, so their ids are merged with the lines and never held whole by a task.
    """
    ex = read_extracts(spark, data_dir)
    products = S.silver_products(ex["crm_prd_info"], LOADED_AT)
    customers = S.latest_customer_records(ex["crm_cust_info"]).hint("merge")
    return joins.unmatched_any_key(ex["crm_sales_details"], [
        (X.match_key(F.col("sls_prd_key")), products, X.match_key(F.col("prd_key"))),
        (F.col("sls_cust_id"), customers, F.col("cst_id")),
    ])


# ---------------------------------------------------------------- gold checks

def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys occurring more than once in either dimension."""
    st = star(spark, data_dir)
    return _union([quality.check_unique_key(dim, key).select(
        F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "duplicate_count")
        for name, dim, key in (("dim_customers", st.dim_customers, "customer_key"),
                               ("dim_products", st.dim_products, "product_key"))])


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that miss the product or the customer dimension."""
    st = star(spark, data_dir)
    return quality.check_star_integrity(st.fact_sales(), [(st.dim_products, "product_key"),
                                                          (st.dim_customers, "customer_key")])


def gold_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three gold checks as one row each: violation count and pass flag.

    Fact lines are counted per pair of keys before the keys meet the dimensions.
    """
    st = star(spark, data_dir)
    pairs = st.fact_sales().groupBy("product_key", "customer_key").agg(F.count("*").alias("lines"))
    missing = quality.check_star_integrity(pairs, [(st.dim_products, "product_key"), (st.dim_customers, "customer_key")])
    counts = [
        ("dim_customers_key_unique", quality.check_unique_key(st.dim_customers, "customer_key").agg(F.count("*").alias("violations"))),
        ("dim_products_key_unique", quality.check_unique_key(st.dim_products, "product_key").agg(F.count("*").alias("violations"))),
        ("fact_dimension_integrity", missing.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("violations"))),
    ]
    return _union([df.select(F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("passed"))
                   for name, df in counts])


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen post-load checks on bronze and silver as one row each.

    Columns: check_name, layer, table_name, violations (rows or values the
    check returns) and passed.  Domain listings count their distinct values
    and pass when every value lies in the allowed label set.
    """
    st = star(spark, data_dir)
    b, s = st.bronze, st.silver
    labels = {
        "cst_marital_status": list(X.MARITAL_STATUS.values()) + [X.MISSING],
        "prd_line": list(X.PRODUCT_LINE.values()) + [X.MISSING],
        "gen": list(X.ERP_GENDER) + [X.MISSING],
        "maintenance": ["Yes", "No"],
    }

    def unlisted(col: str) -> tuple[Column, Column]:
        return ~F.col(col).isin(labels[col]) | F.col(col).isNull(), F.col(col)

    def outer_space(*cols: str) -> tuple[Column, None]:
        return F.array_contains(F.array(*[F.coalesce(quality.has_outer_space(F.col(c)), F.lit(False)) for c in cols]), True), None

    due, born, country = F.col("sls_due_dt"), F.col("bdate"), F.col("cntry")
    measures = [F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price")]
    rules = {
        ("silver", "crm_cust_info"): {"customer_key_spaces": outer_space("cst_key"),
                                      "marital_status_domain": unlisted("cst_marital_status")},
        ("silver", "crm_prd_info"): {"product_name_spaces": outer_space("prd_nm"),
                                     "product_cost_non_negative": (F.col("prd_cost").isNull() | (F.col("prd_cost") < 0), None),
                                     "product_line_domain": unlisted("prd_line"),
                                     "product_period_order": (F.col("prd_end_dt") < F.col("prd_start_dt"), None)},
        ("bronze", "crm_sales_details"): {"due_date_raw": (quality.bad_int_date(due), F.nullif(due, F.lit(0)))},
        ("silver", "crm_sales_details"): {
            "order_date_sequence": (quality.out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]), None),
            "sales_measures": (quality.bad_measures(*measures), F.struct(*measures))},
        ("silver", "erp_cust_az12"): {"birth_date_range": ((born < F.lit(EARLIEST_BIRTH)) | (born > F.lit(AS_OF)), born),
                                      "gender_domain": unlisted("gen")},
        ("silver", "erp_loc_a101"): {"country_domain": (
            country.isNull() | (country == "") | quality.has_outer_space(country), country)},
        ("silver", "erp_px_cat_g1v2"): {"category_spaces": outer_space("cat", "subcat", "maintenance"),
                                        "maintenance_domain": unlisted("maintenance")},
    }
    keys = {"customer_key_unique": ("crm_cust_info", "cst_id"), "product_key_unique": ("crm_prd_info", "prd_id")}
    found = [quality.count_faults((b if layer == "bronze" else s)[table], checks) for (layer, table), checks in rules.items()]
    found += [quality.check_primary_key(s[table], key).agg(F.count("*").alias("violations")).select(F.lit(name).alias("check_name"), "violations")
              for name, (table, key) in keys.items()]
    checks = [(name, layer, table) for (layer, table), named in rules.items() for name in named]
    checks += [(name, "silver", table) for name, (table, _) in keys.items()]
    listed = spark.range(1).select(F.inline(F.array(*[F.struct(*[
        F.lit(v).alias(c) for c, v in zip(("check_name", "layer", "table_name"), check)]) for check in checks])))
    violations = F.coalesce("violations", F.lit(0)).cast("bigint")
    return listed.join(_union(found), "check_name", "left").select(
        "check_name", "layer", "table_name", violations.alias("violations"), (violations == 0).alias("passed"))


# ---------------------------------------------------------------- reports

def report_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct orders, total sales and quantity, first and last order date.

    The fact rows that carry a customer's key are exactly the lines of its
    customer id (repeated where a product is current under two keys), so the
    lines are aggregated per customer id first, map-side, and only the
    per-customer result meets the customer dimension.
    """
    st = star(spark, data_dir)
    products = st.product_rows.select(X.match_key(F.col("product_number")).alias("_prd_match"))
    lines = st.silver["crm_sales_details"].join(
        products, X.match_key(F.col("sls_prd_key")) == F.col("_prd_match"), "left")
    per_customer = lines.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_sales").alias("_sales"), F.sum("sls_quantity").alias("_qty"),
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"))
    dims = st.dim_customers.select("customer_key", "customer_id", "customer_number")
    out = dims.join(per_customer, F.col("customer_id") == F.col("sls_cust_id"), "left")
    return out.select("customer_key", "customer_id", "customer_number",
                      F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                      F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
                      F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("total_quantity"),
                      "first_order_date", "last_order_date")


def _product_totals(st) -> DataFrame:
    """Per product of the dimension: distinct orders and buyers, total sales and quantity in the fact.

    Buyers are the distinct customer keys of the product's fact lines, found
    without numbering the customer dimension: a sales line whose customer id
    matches ``n`` dimension rows stands for ``n`` fact lines with ``n``
    different keys, so it is repeated ``n`` times as copies 1..n, and the
    pair (customer id, copy) stands for the key.  Only the product dimension,
    whose key is shown, is numbered; the fact is read once.
    """
    matches = st.customer_rows.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("_matches"))
    lines = gold_fact_sales(st.silver["crm_sales_details"], st.dim_products, matches,
                            customer_attributes=("customer_id", "_matches")) \
        .where(F.col("product_key").isNotNull()) \
        .withColumn("_copy", F.explode_outer(F.sequence(F.lit(1), F.col("_matches"))))
    per_product = lines.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id", "_copy").alias("customers"),
        F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_qty"))
    dims = st.dim_products.select("product_key", "product_number", "category")
    out = dims.join(per_product, "product_key", "left")
    return out.select("product_key", "product_number", "category",
                      F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                      F.coalesce(F.col("customers"), F.lit(0)).alias("customers"),
                      F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
                      F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("total_quantity"))


def report_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: orders, buyers, sales, quantity and sales rank within its category."""
    totals = _product_totals(star(spark, data_dir))
    # One row per product: a category is a small part of the catalog, whatever the sales volume.
    ranks = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return totals.withColumn("category_rank", F.rank().over(ranks))


def top_products_per_category(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` products by total sales within each category."""
    totals = _product_totals(star(spark, data_dir))
    order = [F.col("total_sales").desc(), F.col("product_key").asc()]
    ranked = top_within_groups(totals, ["category"], order, top, "position")
    return ranked.select("category", "position", "product_key", "product_number", "total_sales")


def _months(df: DataFrame, date_col: str) -> Column:
    return F.trunc(F.col(date_col), "month").alias("month_start")


def report_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: sales, distinct orders, running total and change from the previous month.

    The two windows run over the monthly aggregate, one row per month.  No
    dimension column is shown, so the sales lines meet only the number of
    dimension rows each product key and customer id matches: a line stands
    for that many fact lines, and its amount is weighted by it.
    """
    st = star(spark, data_dir)
    prd = st.product_rows.groupBy(X.match_key(F.col("product_number")).alias("_prd_match")) \
        .agg(F.count(F.lit(1)).alias("_prd_rows"))
    cust = st.customer_rows.groupBy(F.col("customer_id").alias("_cust_match")) \
        .agg(F.count(F.lit(1)).alias("_cust_rows"))
    sales = st.silver["crm_sales_details"].where(F.col("sls_order_dt").isNotNull())
    lines = sales.join(prd, X.match_key(F.col("sls_prd_key")) == F.col("_prd_match"), "left") \
        .join(cust, F.col("sls_cust_id") == F.col("_cust_match"), "left")
    weight = F.coalesce(F.col("_prd_rows"), F.lit(1)) * F.coalesce(F.col("_cust_rows"), F.lit(1))
    monthly = lines.groupBy(_months(lines, "sls_order_dt")).agg(
        F.coalesce(F.sum(F.col("sls_sales") * weight), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count_distinct("sls_ord_num").alias("orders"))
    by_month = Window.orderBy("month_start")
    return monthly.select(
        "month_start", "total_sales", "orders",
        F.sum("total_sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
        .alias("running_total"),
        (F.col("total_sales") - F.lag("total_sales").over(by_month)).cast("bigint").alias("change_from_previous"))


def customers_by_country_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per country and resolved gender (the dimension's rows; keys are not needed)."""
    dim = star(spark, data_dir).customer_rows
    return dim.groupBy("country", "gender").agg(F.count_distinct("customer_id").alias("customers"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales order: lines, repaired totals, distinct customers and first order date."""
    sales = silver_sales(spark, data_dir)
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count_distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer, scored 1-5 and named as a segment.

    Scores compare each customer with quintile boundaries of all buying
    customers, computed as approximate percentiles in one distributed pass
    (scalar subqueries), so no global sort or single-partition window is
    needed.  Customers without sales are their own segment, and so are buyers
    without a dated line, who have no recency and no score for it.
    """
    ex = read_extracts(spark, data_dir)
    customers = S.silver_customers(ex["crm_cust_info"], LOADED_AT).select("cst_id", "cst_key")
    sales = S.silver_sales(ex["crm_sales_details"], LOADED_AT)
    per = sales.where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monetary"))
    per = per.withColumn("recency_days", F.datediff(F.lit(AS_OF), F.col("last_order_date")))
    quintiles = [0.2, 0.4, 0.6, 0.8]
    measures = ("recency_days", "frequency", "monetary")
    bounds = per.select(F.struct(*[F.percentile_approx(c, quintiles, 10000).alias(c) for c in measures])).scalar()

    def score(col: str, higher_is_better: bool) -> Column:
        above = reduce(lambda a, b: a + b, [F.when(F.col(col) > F.get(bounds.getField(col), i), 1).otherwise(0)
                                            for i in range(len(quintiles))])
        s = above + F.lit(1)
        return F.when(F.col(col).isNotNull(), s if higher_is_better else F.lit(6) - s).cast("int")

    scored = per.select("cst_id", "recency_days", "frequency", "monetary",
                        score("recency_days", False).alias("r_score"),
                        score("frequency", True).alias("f_score"),
                        score("monetary", True).alias("m_score"))
    out = customers.join(scored, "cst_id", "left")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when(f.isNull(), "no purchases")
               .when(r.isNull(), "undated purchases")
               .when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r >= 3) & (f >= 3), "loyal")
               .when((r >= 4) & (f <= 2), "new")
               .when((r <= 2) & (f >= 3), "at risk")
               .when((r <= 2) & (f <= 2), "hibernating")
               .otherwise("needs attention"))
    return out.select("cst_id", "cst_key", "recency_days",
                      F.coalesce(F.col("frequency"), F.lit(0)).alias("frequency"),
                      F.coalesce(F.col("monetary"), F.lit(0)).alias("monetary"),
                      "r_score", "f_score", "m_score", segment.alias("segment"))


# ---------------------------------------------------------------- approximate profiles

def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null counts and estimated distinct counts of every raw sales column."""
    return aggregate.approx_column_profile(read_extract(spark, data_dir, "crm_sales_details"), rsd=0.01)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: exact line count and estimated distinct buying customers."""
    sales = silver_sales(spark, data_dir).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return sales.groupBy(_months(sales, "sls_order_dt")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", 0.01).cast("double").alias("customers_estimate"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales amount per category."""
    fact = star(spark, data_dir).fact_lines(("category",))
    q = aggregate.approx_quantiles(fact, "category", "sales_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("category", "lines", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


# ---------------------------------------------------------------- trend reports

def sales_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month and product category: total sales, lines and distinct orders.

    The table behind a category trend chart.  Lines without an order date are
    left out; a line whose product is unknown falls in the NULL category.  No
    key is shown, so the lines come from unnumbered dimension rows.
    """
    fact = star(spark, data_dir).fact_lines(("category",)).where(F.col("order_date").isNotNull())
    return fact.groupBy(_months(fact, "order_date"), "category").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_number").alias("orders"))


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, and how many buy in each later month.

    Only dated lines of known customers count.  Lines are reduced to distinct
    (customer, month) pairs before anything is shuffled by customer, so a
    customer with a huge number of lines weighs no more than any other.
    """
    ex = read_extracts(spark, data_dir)
    customers = ex["crm_cust_info"].select("cst_id").distinct()
    sales = S.silver_sales(ex["crm_sales_details"], LOADED_AT).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    active = sales.select(F.col("sls_cust_id").alias("customer_id"), _months(sales, "sls_order_dt")).distinct()
    known = active.join(customers, F.col("customer_id") == F.col("cst_id"), "left_semi")
    months = Window.partitionBy("customer_id")  # a customer has one row per month
    per_month = known.withColumn("cohort_month", F.min("month_start").over(months)) \
        .groupBy("cohort_month", "month_start").agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("month_start") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.select(
        "cohort_month", "month_start",
        F.months_between("month_start", "cohort_month").cast("int").alias("months_since_first"),
        "customers", size.alias("cohort_size"))


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost and profit per order year and product category, at the cost valid on the order date.

    Lines are summed per product and day before they meet the product versions.
    If several versions are valid, the latest start and then the greatest id wins.
    Lines without a valid version have no cost and no profit.
    """
    ex = read_extracts(spark, data_dir)
    counted = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = S.silver_sales(ex["crm_sales_details"], LOADED_AT).groupBy(
        X.match_key(F.col("sls_prd_key")).alias("code"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum(F.when(counted, F.col("sls_sales"))), F.lit(0)).alias("sales"),
        F.coalesce(F.sum(F.when(counted, F.col("sls_quantity"))), F.lit(0)).alias("units"))
    versions = S.silver_products(ex["crm_prd_info"], LOADED_AT).select(
        X.match_key(F.col("prd_key")).alias("_code"), "prd_start_dt", "prd_end_dt", "prd_id", "cat_id", "prd_cost")
    valid = (F.col("code") == F.col("_code")) & (F.col("prd_start_dt") <= F.col("day")) & (
        F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") > F.col("day")))
    best = F.max_by(F.struct("cat_id", "prd_cost"), F.struct("prd_start_dt", "prd_id")).alias("version")
    costed = days.join(versions, valid, "left").groupBy("code", "day", "lines", "sales", "units").agg(best)
    out = costed.groupBy(F.year("day").alias("order_year"), F.col("version.cat_id").alias("category_id")).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("total_sales"),
        F.sum(F.col("units") * F.col("version.prd_cost")).alias("total_cost"))
    return out.withColumn("profit", F.col("total_sales") - F.col("total_cost"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than chance they meet (lift).

    Products are compared without case and trailing spaces and count once per order.
    """
    lines = read_extract(spark, data_dir, "crm_sales_details")
    items = lines.select(F.col("sls_ord_num").alias("order"), X.match_key(F.col("sls_prd_key")).alias("product")) \
        .where("product <> ''").distinct()
    per_product = items.groupBy("product").agg(F.count("*").alias("n"))
    orders = items.select(F.count_distinct("order").alias("n")).scalar()
    pairs = items.withColumnRenamed("product", "product_a").join(items.withColumnRenamed("product", "product_b"), "order") \
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counted = pairs.join(per_product.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a") \
        .join(per_product.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b")
    together = F.col("orders_together")
    return counted.select("product_a", "product_b", "orders_together", (together / F.col("a")).alias("confidence_ab"),
                          (together / F.col("b")).alias("confidence_ba"), (together * orders / (F.col("a") * F.col("b"))).alias("lift"))


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw product key, its versions in order with validity periods and cost changes.

    For reviewing derived end dates: each version ends at the next version's
    start (as in the silver model), runs ``days_valid`` days (NULL while
    open), and shows its cost (NULL read as 0), the previous version's cost
    and the change.  Versions are ordered by start, id, cost and name, NULLs
    first, so a missing start comes first and ties are numbered reproducibly.
    One window over the product table serves the number, the end and the
    previous cost; its groups are the versions of one key.
    """
    bronze = read_extract(spark, data_dir, "crm_prd_info")
    cost = F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int")
    versions = bronze.select("prd_key", "prd_id", "prd_nm", "prd_start_dt", cost.alias("cost"))
    w = Window.partitionBy("prd_key").orderBy(*[F.col(c).asc_nulls_first()
                                                 for c in ("prd_start_dt", "prd_id", "cost", "prd_nm")])
    start = F.col("prd_start_dt").cast("date")
    end = F.lead("prd_start_dt").over(w).cast("date")
    previous = F.lag("cost").over(w)
    return versions.select(
        "prd_key",
        F.row_number().over(w).cast("int").alias("version"),
        "prd_id",
        start.alias("start_date"),
        end.alias("end_date"),
        F.date_diff(end, start).alias("days_valid"),
        "cost",
        previous.alias("previous_cost"),
        (F.col("cost") - previous).alias("cost_change"),
    )
