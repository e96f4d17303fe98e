"""Cleansing rules on small handmade rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom import functions as X
from starloom.plans import silver as S
from starloom.schemas import BRONZE

D = dt.date


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_decode_codes_trim_and_case(spark):
    df = one_col(spark, ["S", " m", "m ", "s", "D", None, "", " "])
    got = [r[0] for r in df.select(X.decode(F.col("v"), X.MARITAL_STATUS)).collect()]
    assert got == ["Single", "Married", "Married", "Single", "N/A", "N/A", "N/A", "N/A"]


def test_product_line_labels(spark):
    df = one_col(spark, ["M", "R ", "s", "T", None, "X"])
    got = [r[0] for r in df.select(X.decode(F.col("v"), X.PRODUCT_LINE)).collect()]
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "N/A", "N/A"]


def test_erp_gender_synonyms(spark):
    df = one_col(spark, ["F", "M", "Female", "Male", " male ", "FEMALE", " ", "", None])
    got = [r[0] for r in df.select(X.decode_synonyms(F.col("v"), X.ERP_GENDER)).collect()]
    assert got == ["Female", "Male", "Female", "Male", "Male", "Female", "N/A", "N/A", "N/A"]


def test_country_standardization_keeps_unmapped_spelling(spark):
    df = one_col(spark, ["DE", " DE ", "US", "USA", "us", "United States", " France", "France", " ", "", None])
    got = [r[0] for r in df.select(X.standardize(F.col("v"), X.COUNTRY_ALIASES)).collect()]
    assert got == ["Germany", "Germany", "United States", "United States", "United States", "United States",
                   " France", "France", "N/A", "N/A", "N/A"]


def test_id_cleaning(spark):
    df = one_col(spark, ["NASCU1", "nasCU2", "CU3", "XNASCU4", None])
    got = [r[0] for r in df.select(S.clean_demographics_id(F.col("v"))).collect()]
    assert got == ["CU1", "CU2", "CU3", "XNASCU4", None]
    loc = one_col(spark, ["CU-0001", "CU0002", "C-U-3"])
    assert [r[0] for r in loc.select(S.clean_location_id(F.col("v"))).collect()] == ["CU0001", "CU0002", "CU3"]


def test_composite_product_key(spark):
    df = one_col(spark, ["CO-RF-FR-R92B-58", "AB-CD", None])
    rows = df.select(X.category_id(F.col("v")), X.product_code(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("CO_RF", "FR-R92B-58"), ("AB_CD", ""), (None, None)]


def test_day_first_dates(spark):
    df = one_col(spark, ["06/04/2016", "6/4/2016", "31/02/2021", "2020-01-05", " 1/1/2020", "1/1/20201",
                         "29/2/2024", None])
    got = [r[0] for r in df.select(X.parse_dmy(F.col("v"))).collect()]
    assert got == [D(2016, 4, 6), D(2016, 4, 6), None, None, None, None, D(2024, 2, 29), None]


def test_day_first_dates_strict_raises(spark):
    df = one_col(spark, ["31/02/2021"])
    with pytest.raises(Exception):
        df.select(X.parse_dmy(F.col("v"), strict=True)).collect()


def test_integer_dates(spark):
    df = one_col(spark, [20101229, 0, 32154, 4589, 20110231, -1, 20600101, -1234567, None], "int")
    got = [r[0] for r in df.select(X.parse_int_date(F.col("v"))).collect()]
    assert got == [D(2010, 12, 29), None, None, None, None, None, D(2060, 1, 1), None, None]


def test_integer_dates_equal_text_parse(spark):
    """The arithmetic parser agrees with parsing each value's text as yyyyMMdd."""
    edges = [10000000, 10000101, 99991231, 99999999, 100000000, 9999999, 19000229, 20000229, 20240229,
             20230229, 20230431, 20230430, 20231301, 20230001, 20230100, 20231232, 20231231, 2147483647]
    sweep = list(range(20231200, 20240300, 7))
    values = edges + sweep + [-v for v in edges]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    text = F.col("v").cast("string")
    expected = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    mismatches = df.where(~X.parse_int_date(F.col("v")).eqNullSafe(expected)).collect()
    assert mismatches == []


# (sales, quantity, price) -> (sales out, price out), worked out by hand from the repair rules.
MEASURE_CASES = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, None), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((90, 2, -50), (100, 45)),
    ((100, 2, 0), (0, 50)),
    ((101, 2, None), (101, 50)),
    ((None, 2, -50), (100, None)),
    ((-7, 2, None), (None, -3)),
    ((100, 0, None), (100, None)),
    ((100, None, 50), (100, 50)),
    ((None, 2, None), (None, None)),
]


def test_measure_repair_truth_table(spark):
    df = spark.createDataFrame([c for c, _ in MEASURE_CASES], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(X.repaired_sales(s, q, p), X.repaired_price(s, q, p)).collect()]
    assert got == [want for _, want in MEASURE_CASES]


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def test_customer_dedup_by_parsed_date_not_text(spark):
    # Text order would pick 31/01/2020; the parsed date 2020-02-01 is newer.
    rows = [(1, "CU1", "A", "B", "S", "F", "31/01/2020"),
            (1, "CU1", "C", "D", "M", "M", "01/02/2020"),
            (1, "CU1", "E", "F", "S", "F", None),
            (None, "CU9", "X", "Y", "S", "F", "01/01/2021")]
    out = S.silver_customers(_customers(spark, rows), dt.datetime(2026, 1, 1)).collect()
    assert len(out) == 1
    assert out[0]["cst_create_date"] == D(2020, 2, 1) and out[0]["cst_firstname"] == "C"


def test_customer_dedup_ties_and_repeats(spark):
    rows = [(2, "CU2", "Bea", "Z", "S", "F", "5/5/2020"),
            (2, "CU2", "Ann", "Z", "S", "F", "5/5/2020"),
            (2, "CU2", "Ann", "Z", "S", "F", "5/5/2020"),
            (2, "CU2", None, "Z", "S", "F", "5/5/2020"),
            (3, "CU3", " Cy ", " Lo", " m", "f ", "2020-05-05")]
    out = {r["cst_id"]: r for r in S.silver_customers(_customers(spark, rows)).collect()}
    assert out[2]["cst_firstname"] == "Ann"
    assert (out[3]["cst_firstname"], out[3]["cst_lastname"], out[3]["cst_marital_status"], out[3]["cst_gndr"],
            out[3]["cst_create_date"]) == ("Cy", "Lo", "Married", "Female", None)


def test_keep_latest_equals_rank_one(spark):
    from starloom.operators.windows import keep_latest, rank_by_recency
    rows = [(k % 7 if k % 11 else None, f"CU{k % 3}", f"n{k % 5}", "l", "S", "F",
             f"{1 + k % 28}/{1 + k % 12}/20{10 + k % 9}" if k % 13 else None) for k in range(300)]
    df = _customers(spark, rows)
    recency = X.parse_dmy(F.col("cst_create_date"))
    latest = keep_latest(df.where(F.col("cst_id").isNotNull()), ["cst_id"], recency, S.CUSTOMER_TIEBREAK)
    ranked = rank_by_recency(df, ["cst_id"], recency, S.CUSTOMER_TIEBREAK)
    firsts = ranked.where((F.col("recency_rank") == 1) & F.col("cst_id").isNotNull()).drop("recency_rank")
    assert sorted(latest.collect()) == sorted(firsts.collect())
    sizes = {r["cst_id"]: r["n"] for r in ranked.groupBy("cst_id").agg(F.count("*").alias("n")).collect()}
    tops = {r["cst_id"]: r["m"] for r in ranked.groupBy("cst_id").agg(F.max("recency_rank").alias("m")).collect()}
    assert sizes == tops


def _products(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_prd_info"])


def test_product_versions_and_moved_category(spark):
    t = dt.datetime
    rows = [(1, "AA-BB-P1", "P", None, "M", t(2011, 7, 1), "01/01/2000"),
            (2, "AA-BB-P1", "P", 5, "r", t(2012, 7, 1, 13, 30), None),
            (3, "CC-DD-P1", "P", -1, None, t(2013, 1, 1), None)]
    out = {r["prd_id"]: r for r in S.silver_products(_products(spark, rows)).collect()}
    assert out[1]["prd_end_dt"] == D(2012, 7, 1) and out[2]["prd_end_dt"] is None
    assert out[3]["prd_end_dt"] is None and out[3]["cat_id"] == "CC_DD" and out[3]["prd_key"] == "P1"
    assert (out[1]["prd_cost"], out[2]["prd_line"], out[3]["prd_cost"]) == (0, "Road", -1)
    assert out[2]["prd_start_dt"] == D(2012, 7, 1)


def test_gap_days_gives_inclusive_end(spark):
    from starloom.operators.windows import derive_end_dates
    t = dt.datetime
    df = _products(spark, [(1, "K", "P", 1, "M", t(2011, 7, 1), None), (2, "K", "P", 1, "M", t(2012, 7, 1), None)])
    got = {r["prd_id"]: r["e"] for r in derive_end_dates(df, ["prd_key"], "prd_start_dt", "e", ["prd_id"], 1)
           .collect()}
    assert got == {1: D(2012, 6, 30), 2: None}


def test_future_birth_dates_cleared(spark):
    df = spark.createDataFrame([("NASCU1", D(2026, 1, 1), "F"), ("CU2", D(2026, 1, 2), "m"),
                                ("CU3", D(1916, 2, 10), None)], BRONZE["erp_cust_az12"])
    out = [(r["cid"], r["bdate"], r["gen"]) for r in S.silver_demographics(df, D(2026, 1, 1)).collect()]
    assert out == [("CU1", D(2026, 1, 1), "Female"), ("CU2", None, "Male"), ("CU3", D(1916, 2, 10), "N/A")]
