"""Erased customers are in no file of the warehouse, and the rest is as if they had never been delivered."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from extract_folders import data_dir

from starloom.plans import job_queries, jobs, lasting_keys
from starloom.plans.erasure import erase_customers
from starloom.plans.warehouse import AS_OF, LOADED_AT
from starloom.schemas import LOAD_ORDER
from starloom.sources import tables
from starloom.sources.tables import Change, read_extract, scan_table
from starloom.streaming.jobs import merge_customer_history


def contents(spark, root):
    change = Change(spark, root)
    return {key: Counter(map(tuple, change.scan(*key.split("/")).drop("dwh_create_date").collect())) for key in change.tables}


def number(text):
    return None if text is None else text.rstrip(" ").upper()


def remaining(bronze, listed):
    """Plain reading of what is left of the bronze rows."""
    numbers = {number(r.cst_key) for r in bronze["crm_cust_info"] if r.cst_id in listed} - {None}
    strip = lambda cid: cid[3:] if cid and cid.upper().startswith("NAS") else cid
    keep = {
        "crm_cust_info": lambda r: r.cst_id not in listed and number(r.cst_key) not in numbers,
        "erp_cust_az12": lambda r: number(strip(r.cid)) not in numbers,
        "erp_loc_a101": lambda r: number(r.cid and r.cid.replace("-", "")) not in numbers,
    }
    return {name: [r for r in rows if name not in keep or keep[name](r)] for name, rows in bronze.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_erased_customers_leave_no_trace(spark, run_dir, folder):
    job_queries.store_warehouse(spark, data_dir(folder), run_dir)
    bronze = {name: scan_table(spark, run_dir, "bronze", name).collect() for name in LOAD_ORDER}
    sales = scan_table(spark, run_dir, "silver", "crm_sales_details").groupBy().sum("sls_sales").first()[0]
    listed = {r.cst_id for r in bronze["crm_cust_info"] if r.cst_id is not None and r.cst_id % 5 == 0}
    requests = spark.createDataFrame([(i,) for i in [*listed, None, *listed]], "cst_id int")
    assert listed and erase_customers(spark, run_dir, requests, AS_OF, LOADED_AT) == []

    left = remaining(bronze, listed)
    left["crm_sales_details"] = [tuple(None if c == "sls_cust_id" and r[c] in listed else r[c] for c in r.__fields__) for r in left["crm_sales_details"]]
    expected = {name: spark.createDataFrame(rows, read_extract(spark, data_dir(folder), name).schema) for name, rows in left.items()}
    other = Change(spark, f"{run_dir}/expected")
    for name, rows in expected.items():
        other.replace(rows, "bronze", name)
    jobs.write_silver(other, AS_OF, LOADED_AT)
    jobs.write_gold(other)
    other.publish()
    after = contents(spark, run_dir)
    assert after == contents(spark, f"{run_dir}/expected")
    assert scan_table(spark, run_dir, "silver", "crm_sales_details").groupBy().sum("sls_sales").first()[0] == sales
    for layer in ("bronze", "silver"):
        for path in glob.glob(f"{run_dir}/{layer}/crm_cust_info/*"):
            assert not listed & {r.cst_id for r in spark.read.parquet(path).collect()}

    assert erase_customers(spark, run_dir, requests, AS_OF, LOADED_AT) == [] and contents(spark, run_dir) == after


def test_tables_beside_the_load_are_erased_too(spark, run_dir):
    """Quarantined and parsed lines, the history and the owners of lasting keys."""
    job_queries.store_warehouse(spark, data_dir("sf0.001"), run_dir)
    customer = scan_table(spark, run_dir, "silver", "crm_cust_info").where("cst_key is not null").orderBy("cst_id").first()
    # Made-up lines with a field too many or too few.
    bad = [("source_crm/cust_info_9.csv", 2, f"{customer.cst_id},x"), ("source_erp/cust_az12_9.csv", 2, f"NAS{customer.cst_key.lower()} ,1990-01-01,F,,"),
           ("source_erp/loc_a101_9.csv", 2, f"{customer.cst_key[:2]}-{customer.cst_key[2:]}"), ("source_erp/loc_a101_9.csv", 3, "somebody else")]
    jobs.apply_delivery(spark, spark.createDataFrame(bad, "file_name string, line_no bigint, line string"), run_dir, AS_OF, LOADED_AT)
    raw = scan_table(spark, run_dir, "bronze", "crm_cust_info")
    merge_customer_history(raw, run_dir)
    change = Change(spark, run_dir)
    lasting_keys.extend_keys(change, raw, scan_table(spark, run_dir, "bronze", "crm_prd_info"), 1)
    change.publish()
    keys = {r.surrogate_key: r.member for r in scan_table(spark, run_dir, "gold", "customer_keys").collect()}

    erase_customers(spark, run_dir, spark.createDataFrame([(customer.cst_id,)], "cst_id int"), AS_OF, LOADED_AT)
    assert [r.line for r in scan_table(spark, run_dir, "bronze", "quarantined_lines").collect()] == ["somebody else"]
    assert scan_table(spark, run_dir, "bronze", "parsed_lines").count() == 0
    history = {r.cst_id for r in scan_table(spark, run_dir, "silver", "customer_history").collect()}
    assert history == {int(m) for m in keys.values()} - {customer.cst_id}
    after = {r.surrogate_key: r.member for r in scan_table(spark, run_dir, "gold", "customer_keys").collect()}
    assert after == {k: None if m == str(customer.cst_id) else m for k, m in keys.items()}


def test_folders_of_other_processes_are_listed_and_stay(spark, run_dir):
    job_queries.store_warehouse(spark, data_dir("odd"), run_dir)
    old = set(tables._written_here)
    tables._written_here.clear()  # as if another process had written them
    left = erase_customers(spark, run_dir, spark.createDataFrame([(1,)], "cst_id int"), AS_OF, LOADED_AT)
    assert len(left) == 10 and set(left) <= old
    assert all(glob.glob(f"{folder}/*.parquet") for folder in left)
    assert left == tables.unused_folders(spark, run_dir, most=1)
