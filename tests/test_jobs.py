"""Load jobs end to end over CSV files the tests write: refresh, rerun, failure, resume."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.schemas import LOAD_ORDER, SOURCE_FILES
from starloom.sources.tables import scan_table

AS_OF = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 1, 1)

# Small made-up extracts; outer spaces, quotes and commas inside fields are deliberate.
FILES = {
    "crm_cust_info": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        '1,CU1, Ann,"Lee, Jr",S,F,1/2/2020',
        "1,CU1,Ann,Lee,M,F,5/2/2020",
        ",CU9,No,Id,S,F,1/1/2020",
        "2,CU2,Bo,Ng, m ,,2020-01-01",
    ],
    "crm_prd_info": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,AA-BB-P1, Bike,100,M,2020-01-01 00:00:00,",
        "11,AA-BB-P1, Bike,,R ,2021-01-01 08:30:00,01/01/2020",
    ],
    "crm_sales_details": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,P1,1,20210105,20210107,20210110,200,2,100",
        "SO2,P1,2,0,20210107,20210110,,2,-50",
        "SO2,P1,2,0,20210107,20210110,,2,-50",
    ],
    "erp_cust_az12": ["cid,bdate,gen", "NASCU1,1980-05-05,F", "CU2,2030-01-01, male "],
    "erp_loc_a101": ["cid,cntry", "CU-1,DE", "CU-2, France"],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "AA_BB,Bikes,Road,Yes"],
}


def write_delivery(folder: str, omit: tuple[str, ...] = ()) -> str:
    for name, lines in FILES.items():
        if name in omit:
            continue
        path = os.path.join(folder, SOURCE_FILES[name])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def snapshot(spark, root):
    out = {}
    for layer, names in (("bronze", LOAD_ORDER), ("silver", LOAD_ORDER), ("gold", jobs.GOLD_ORDER)):
        for name in names:
            df = scan_table(spark, root, layer, name)
            out[(layer, name)] = Counter(tuple(r) for r in df.drop(*[c for c in df.columns if c == "dwh_create_date"])
                                         .collect())
    return out


def test_refresh_then_rerun_is_identical(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"))
    root = os.path.join(run_dir, "wh")
    log = jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    assert [(e.layer, e.table_name, e.status) for e in log][:2] == [("bronze", "crm_cust_info", "success"),
                                                                     ("bronze", "crm_prd_info", "success")]
    assert len(log) == 15 and all(e.status == "success" for e in log)
    rows = {(e.layer, e.table_name): e.rows for e in log}
    assert rows[("bronze", "crm_cust_info")] == 4 and rows[("silver", "crm_cust_info")] == 2
    assert rows[("bronze", "crm_sales_details")] == 3 and rows[("gold", "fact_sales")] == 3
    first = snapshot(spark, root)
    bronze_cust = scan_table(spark, root, "bronze", "crm_cust_info").collect()
    assert any(r["cst_firstname"] == " Ann" and r["cst_lastname"] == "Lee, Jr" for r in bronze_cust)
    cust = {r["cst_id"]: r for r in scan_table(spark, root, "silver", "crm_cust_info").collect()}
    assert cust[1]["cst_marital_status"] == "Married" and cust[2]["cst_create_date"] is None
    again = jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    assert [(e.table_name, e.rows) for e in again] == [(e.table_name, e.rows) for e in log]
    assert snapshot(spark, root) == first
    stamps = scan_table(spark, root, "silver", "erp_loc_a101").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [LOADED]


def test_missing_file_stops_and_reports(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"), omit=("crm_sales_details",))
    root = os.path.join(run_dir, "wh")
    log = jobs.load_bronze(spark, source, root, on_error="report")
    assert [e.status for e in log] == ["success", "success", "failed", "skipped", "skipped", "skipped"]
    failed = log[2]
    assert failed.rows is None and failed.error and failed.seconds is not None
    assert all(e.error is None and e.seconds is None for e in log[3:])
    assert not os.path.exists(os.path.join(root, "bronze", "erp_cust_az12"))
    with pytest.raises(jobs.LoadFailed) as caught:
        jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    assert [e.status for e in caught.value.entries][2] == "failed"
    assert not os.path.exists(os.path.join(root, "silver"))


def test_resume_after_failure_equals_clean_run(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"), omit=("crm_sales_details",))
    root = os.path.join(run_dir, "wh")
    with pytest.raises(jobs.LoadFailed):
        jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    write_delivery(source)
    resumed = jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    clean_root = os.path.join(run_dir, "clean")
    clean = jobs.refresh_warehouse(spark, write_delivery(os.path.join(run_dir, "delivery2")), clean_root,
                                   AS_OF, LOADED)
    assert [(e.layer, e.table_name, e.status, e.rows) for e in resumed] == \
        [(e.layer, e.table_name, e.status, e.rows) for e in clean]
    assert snapshot(spark, root) == snapshot(spark, clean_root)


def test_malformed_row_fails_the_load(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"))
    with open(os.path.join(source, SOURCE_FILES["erp_loc_a101"]), "a", encoding="utf-8") as fh:
        fh.write("CU-3,DE,extra,fields\n")
    log = jobs.load_bronze(spark, source, os.path.join(run_dir, "wh"), on_error="report")
    assert [e.status for e in log][-2:] == ["failed", "skipped"]


def test_lineage_tags_every_row(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"))
    report = {r["table_name"]: r for r in jobs.lineage_report(spark, source, LOADED).collect()}
    assert set(report) == set(LOAD_ORDER)
    for name, r in report.items():
        assert r["rows"] == len(FILES[name]) - 1
        assert r["source_file"].endswith(SOURCE_FILES[name])
        assert r["source_system"] == SOURCE_FILES[name].split("/")[0].split("_")[1]
        assert r["loaded_at"] == LOADED


def test_gold_summary_keys_are_dense(spark, run_dir):
    source = write_delivery(os.path.join(run_dir, "delivery"))
    root = os.path.join(run_dir, "wh")
    jobs.refresh_warehouse(spark, source, root, AS_OF, LOADED)
    summary = {r["object_name"]: r for r in jobs.gold_summary(spark, root).collect()}
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        assert summary[name]["key_column"] == key
        assert (summary[name]["min_key"], summary[name]["max_key"]) == (1, summary[name]["rows"])
        keys = scan_table(spark, root, "gold", name).agg(F.count_distinct(key)).first()[0]
        assert keys == summary[name]["rows"]
    assert summary["fact_sales"]["key_column"] is None
