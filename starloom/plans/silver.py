"""Silver models: one cleansing rule set per bronze table.

Each model reads exactly one bronze DataFrame, so the six loads are
independent.  Only customers shuffle (deduplication by id, pre-aggregated
map-side) and products (a small window over version history); the other four
are single projections that stay in one pipelined stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import functions as X
from starloom.operators.cleanse import load_stamp
from starloom.operators.windows import derive_end_dates, keep_latest

# Raw customer columns after the id, the tie-break order of equal create dates.
CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                     "cst_gndr", "cst_create_date"]


def latest_customer_records(bronze: DataFrame) -> DataFrame:
    """Raw CRM customer records, one per non-NULL id: the latest by parsed create date.

    Unreadable or missing dates rank last; ties go to the record that sorts
    first on the other raw columns, ascending, NULLs last.
    """
    present = bronze.where(F.col("cst_id").isNotNull())
    return keep_latest(present, ["cst_id"], X.parse_dmy(F.col("cst_create_date")), CUSTOMER_TIEBREAK)


def cleanse_customer_columns(records: DataFrame, loaded_at: dt.datetime | Column | None,
                             keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim names, decode marital status and gender, parse the create date; columns in ``keep`` stay as they are."""
    return records.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        F.trim(F.col("cst_firstname")).alias("cst_firstname"),
        F.trim(F.col("cst_lastname")).alias("cst_lastname"),
        X.decode(F.col("cst_marital_status"), X.MARITAL_STATUS).alias("cst_marital_status"),
        X.decode(F.col("cst_gndr"), X.CRM_GENDER).alias("cst_gndr"),
        X.parse_dmy(F.col("cst_create_date")).alias("cst_create_date"),
        load_stamp(loaded_at).alias("dwh_create_date"),
        *keep,
    )


def silver_customers(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """CRM customers: NULL ids dropped, latest record per id, names trimmed, codes decoded."""
    return cleanse_customer_columns(latest_customer_records(bronze), loaded_at)


def silver_products(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """CRM product versions, every row kept.

    The key is split into category id and product code; a NULL cost becomes 0;
    the line code is decoded; the start loses its time of day.  The source end
    date is discarded: each version ends at the next start of the same raw,
    full key (ordered by start, then id), so a product that moved category
    keeps one open version per key.  The window runs before the key is
    replaced, on the raw key.
    """
    with_end = derive_end_dates(bronze, ["prd_key"], "prd_start_dt", "_derived_end", ["prd_id"])
    return with_end.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        X.category_id(F.col("prd_key")).alias("cat_id"),
        X.product_code(F.col("prd_key")).alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        X.decode(F.col("prd_line"), X.PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_derived_end").alias("prd_end_dt"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def silver_sales(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """CRM sales lines, every row kept: yyyyMMdd numbers become dates, amount and price repaired."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return bronze.select(
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        X.parse_int_date(F.col("sls_order_dt")).alias("sls_order_dt"),
        X.parse_int_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        X.parse_int_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        X.repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        X.repaired_price(s, q, p).alias("sls_price"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def clean_demographics_id(cid: Column) -> Column:
    """ERP demographics id in CRM form: one leading 'NAS' removed, case ignored."""
    return X.strip_prefix(cid, "NAS")


def clean_location_id(cid: Column) -> Column:
    """ERP location id in CRM form: every '-' removed."""
    return X.remove_all(cid, "-")


def silver_demographics(bronze: DataFrame, as_of: dt.date,
                        loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """ERP demographics, every row kept: id prefix stripped, future birth dates cleared,
    gender spellings normalized."""
    return bronze.select(
        clean_demographics_id(F.col("cid")).alias("cid"),
        X.null_after(F.col("bdate"), as_of).alias("bdate"),
        X.decode_synonyms(F.col("gen"), X.ERP_GENDER).alias("gen"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def silver_locations(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """ERP locations, every row kept: hyphens removed from ids, country codes standardized."""
    return bronze.select(
        clean_location_id(F.col("cid")).alias("cid"),
        X.standardize(F.col("cntry"), X.COUNTRY_ALIASES).alias("cntry"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def silver_categories(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """ERP categories copied unchanged, every row kept."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(loaded_at).alias("dwh_create_date"))


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date,
                 loaded_at: dt.datetime | Column | None = None) -> dict[str, DataFrame]:
    """All six silver models, keyed by their bronze table name."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], loaded_at),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }
