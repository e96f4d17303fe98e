"""Landing-line parsing against an independent parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

import pytest

from extract_folders import data_dir
from starloom.schemas import BRONZE, TEXT_WIDTH
from starloom.sources import landing

KINDS = {name.split("_", 1)[1]: name for name in BRONZE}


def brute_fields(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True)) if line else [""]


def brute_converts(value: str, type_name: str) -> bool:
    if type_name in ("int", "bigint"):
        if not re.fullmatch(r"-?[0-9]+", value):
            return False
        bound = 2 ** 31 if type_name == "int" else 2 ** 63
        return -bound <= int(value) < bound
    try:
        if type_name == "date":
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)) and bool(dt.date.fromisoformat(value))
        if type_name.startswith("timestamp"):
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value)) and bool(
                dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False
    return True


def brute_valid(file_name: str, line: str) -> bool:
    base = file_name.rsplit("/", 1)[-1]
    table = KINDS.get(base.rsplit("_", 1)[0]) if "_" in base else None
    if table is None:
        return False
    schema = BRONZE[table]
    fields = brute_fields(line)
    if len(fields) != len(schema.fields):
        return False
    for value, f in zip(fields, schema.fields):
        type_name = f.dataType.simpleString()
        if type_name == "string":
            if len(value) > TEXT_WIDTH:
                return False
        elif value != "" and not brute_converts(value, type_name):
            return False
    return True


def brute_counts(rows) -> dict[str, tuple[int, int, int]]:
    counts: dict[str, list[int]] = {}
    for file_name, line_no, line in rows:
        if line_no <= 1:
            continue
        c = counts.setdefault(file_name, [0, 0, 0])
        c[0] += 1
        ok = brute_valid(file_name, line)
        c[1] += ok
        c[2] += not ok
    return {k: tuple(v) for k, v in counts.items()}


# Made-up delivery lines for the test, each probing one rule.
HANDMADE = [
    ("in/cust_info_b1.csv", 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
    ("in/cust_info_b1.csv", 2, '1,CU1,"Smith, Jr",Lee,S,F,1/1/2020'),
    ("in/cust_info_b1.csv", 3, '2,CU2,"He said ""hi""",Lee,S,F,1/1/2020'),
    ("in/cust_info_b1.csv", 4, "3x,CU3,A,B,S,F,1/1/2020"),
    ("in/cust_info_b1.csv", 5, ""),
    ("in/cust_info_b1.csv", 6, "4,CU4,A,B,S,F"),
    ("in/cust_info_b1.csv", 7, "5,CU5,A,B,S,F,1/1/2020,extra"),
    ("in/cust_info_b1.csv", 8, "6,CU6," + "x" * 51 + ",B,S,F,1/1/2020"),
    ("in/cust_info_b1.csv", 9, ",CU7,,,,,"),
    ("in/cust_info_b1.csv", 10, "+8,CU8,A,B,S,F,1/1/2020"),
    ("in/cust_info_b1.csv", 11, "99999999999999999999,CU9,A,B,S,F,1/1/2020"),
    ("in/prd_info_b1.csv", 2, "1,AA-BB-P1,Name,10,M,2020-01-01 00:00:00,"),
    ("in/prd_info_b1.csv", 3, "2,AA-BB-P1,Name,10,M,2020-02-30 00:00:00,"),
    ("in/prd_info_b1.csv", 4, "3,AA-BB-P1,Name,99999999999,M,2020-01-01 00:00:00,"),
    ("in/cust_az12_b1.csv", 2, "NASCU1,1980-01-01,F"),
    ("in/cust_az12_b1.csv", 3, "NASCU1,1980-1-1,F"),
    ("in/unknown_b1.csv", 2, "a,b"),
]


def test_handmade_lines_match_independent_parser(spark):
    df = spark.createDataFrame(HANDMADE, "file_name string, line_no bigint, line string")
    got = {r["file_name"]: (r["data_lines"], r["loaded"], r["quarantined"])
           for r in landing.landing_counts(landing.parse_landing_lines(df)).collect()}
    assert got == brute_counts(HANDMADE)
    parsed = {r["line_no"]: r for r in landing.parse_landing_lines(df).where("file_name = 'in/cust_info_b1.csv'")
              .collect()}
    assert parsed[2]["fields"][2] == "Smith, Jr" and parsed[3]["fields"][2] == 'He said "hi"'
    assert parsed[2]["valid"] and not parsed[4]["valid"] and "cst_id" in parsed[4]["reason"]
    typed = {r["cst_key"]: r for r in landing.typed_rows(landing.parse_landing_lines(df), "crm_cust_info").collect()}
    assert typed["CU7"]["cst_id"] is None and typed["CU7"]["cst_firstname"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_landing_counts_match_independent_parser(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    got = {r["file_name"]: (r["data_lines"], r["loaded"], r["quarantined"])
           for r in landing.landing_counts(landing.parse_landing_lines(lines)).collect()}
    assert got == brute_counts(rows)
    checks = {r["file_name"]: r for r in landing.file_row_counts(lines).collect()}
    for name, (data, loaded, _) in brute_counts(rows).items():
        assert (checks[name]["file_lines"], checks[name]["loaded_rows"]) == (data, loaded)
        assert checks[name]["complete"] == (data == loaded)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_profile_matches_independent_count(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    want: Counter = Counter()
    files = set()
    for r in lines.collect():
        base = r["file_name"].rsplit("/", 1)[-1]
        table = KINDS.get(base.rsplit("_", 1)[0])
        if table is None:
            continue
        files.add((r["file_name"], table))
        if r["line_no"] <= 1:
            continue
        fields = brute_fields(r["line"])
        for i, f in enumerate(BRONZE[table].fields):
            v = fields[i] if i < len(fields) else ""
            type_name = f.dataType.simpleString()
            want[(r["file_name"], f.name, "empty")] += v == ""
            want[(r["file_name"], f.name, "bad")] += v != "" and type_name != "string" and not brute_converts(
                v, type_name)
            want[(r["file_name"], f.name, "wide")] += len(v) > TEXT_WIDTH
    got = {(r["file_name"], r["column_name"]): (r["empty_values"], r["unconvertible_values"], r["overwide_values"])
           for r in landing.field_profile(lines).collect()}
    assert set(got) == {(fn, f.name) for fn, t in files for f in BRONZE[t].fields}
    for (fn, col), counts in got.items():
        assert counts == (want[(fn, col, "empty")], want[(fn, col, "bad")], want[(fn, col, "wide")])
