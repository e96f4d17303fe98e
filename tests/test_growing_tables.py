"""Queries are planned so that no task holds more as the tables grow."""

from __future__ import annotations

from extract_folders import data_dir

from starloom.plans import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_sales_lines_meet_before_they_are_counted(spark):
    found = plan(queries.repeated_sales_lines(spark, data_dir("sf0.001")))
    assert found.rindex("HashAggregate") < found.index("Exchange")


def test_customer_ids_are_merged_with_sales_lines(spark):
    assert "SortMergeJoin [_ck1" in plan(queries.sales_with_unknown_keys(spark, data_dir("sf0.001")))
