"""Declared schemas of every warehouse table.

Bronze tables hold the six extracts exactly as delivered; silver tables hold
their cleansed form plus a load stamp; gold holds the star schema.  Columns
are never inferred: readers and writers conform data to these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Width limit of every text column in the source system.
TEXT_WIDTH = 50


# Spark types by the names used in the column lists below.
_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
          "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType()}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from a ``"name type, name type"`` column list."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string"),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt string"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Load order of the bronze and silver jobs: CRM before ERP.
LOAD_ORDER = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]

# Relative file of each extract inside a delivery folder.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}

SILVER = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"),
}

AUDIT = _schema(
    "layer string, table_name string, status string, rows bigint, seconds double, "
    "error string, error_class string, sql_state string")
