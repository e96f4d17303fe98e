"""Gold models: the star schema of customers, products and sales.

Text business keys join in :func:`starloom.functions.match_key` form
(trailing spaces and case ignored).  Dimensions get dense 1..N surrogate keys
after all joins.  The fact keeps every silver line, takes the current product
version whatever the order date, and leaves a NULL key where no dimension row
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import functions as X
from starloom.operators.windows import assign_surrogate_key

# Numbering order of each dimension, NULLs first.  The leading columns define
# the key; the rest only make the order of otherwise tied rows reproducible.
CUSTOMER_KEY_ORDER = ("customer_id", "birthdate", "gender", "country", "customer_number", "first_name",
                      "last_name", "marital_status", "create_date")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "subcategory", "maintenance", "category",
                     "product_name", "category_id", "cost", "product_line")


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to every matching demographics and location row."""
    demo = demographics.select(X.match_key(F.col("cid")).alias("_demo_key"),
                               F.col("bdate").alias("erp_bdate"), F.col("gen").alias("erp_gen"))
    loc = locations.select(X.match_key(F.col("cid")).alias("_loc_key"), F.col("cntry").alias("erp_cntry"))
    key = X.match_key(F.col("cst_key"))
    joined = customers.join(demo, key == F.col("_demo_key"), "left")
    return joined.join(loc, key == F.col("_loc_key"), "left").drop("_demo_key", "_loc_key")


def resolved_gender(crm: str = "cst_gndr", erp: str = "erp_gen"):
    """CRM gender unless it is the missing label, else the ERP gender, else the label."""
    a = F.col(crm)
    usable = a.isNotNull() & (F.upper(a) != F.lit(X.MISSING.upper()))
    return F.when(usable, a).otherwise(F.coalesce(F.col(erp), F.lit(X.MISSING)))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of the customer dimension before numbering."""
    joined = enriched_customers(customers, demographics, locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("erp_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolved_gender().alias("gender"),
        F.col("erp_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with ERP birth date, country and fallback gender."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_key(rows, "customer_key", [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER])


def enriched_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to every matching category row."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(X.match_key(F.col("id")).alias("_cat_key"), "cat", "subcat", "maintenance")
    return current.join(cats, X.match_key(F.col("cat_id")) == F.col("_cat_key"), "left").drop("_cat_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows of the product dimension before numbering."""
    joined = enriched_products(products, categories)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with their category."""
    rows = product_rows(products, categories)
    return assign_surrogate_key(rows, "product_key", [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER])


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def fact_sales(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
               product_attributes: tuple[str, ...] = (), customer_attributes: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: every silver line with the surrogate keys of its product and customer.

    ``product_attributes`` and ``customer_attributes`` name dimension columns to
    carry along from the same lookups, so a report over the fact and its
    dimensions needs no second join of the fact.  Given dimension rows without
    surrogate keys (:func:`product_rows`, :func:`customer_rows`), it returns
    the same lines with the same multiplicity and no key columns: reports that
    never show a key skip numbering the dimensions.
    """
    prd_key = ["product_key"] if "product_key" in dim_prod.columns else []
    cust_key = ["customer_key"] if "customer_key" in dim_cust.columns else []
    prod = dim_prod.select(X.match_key(F.col("product_number")).alias("_prd_match"), *prd_key, *product_attributes)
    cust = dim_cust.select(F.col("customer_id").alias("_cust_match"), *cust_key, *customer_attributes)
    lines = sales.join(prod, X.match_key(F.col("sls_prd_key")) == F.col("_prd_match"), "left")
    lines = lines.join(cust, F.col("sls_cust_id") == F.col("_cust_match"), "left")
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        *prd_key,
        *cust_key,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attributes, *customer_attributes,
    )


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold objects from the six silver models."""
    dim_c = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dim_p = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return {"dim_customers": dim_c, "dim_products": dim_p,
            "fact_sales": fact_sales(silver["crm_sales_details"], dim_p, dim_c)}
