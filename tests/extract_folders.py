"""Where the tests find the extract folders, and DuckDB over one of them.

The folder holding the sf0.001, sf0.01 and sf0.1 extract folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb

EXTRACTS = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
            "erp_px_cat_g1v2", "landing_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each extract of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    for name in EXTRACTS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
