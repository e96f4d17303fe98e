"""Reference SQL for the warehouse queries, in DuckDB's dialect.

Each constant states in plain SQL what the query of the same name returns,
over the extract tables registered as views under their own names.  The
tests run these in DuckDB and compare the results with the Spark queries as
multisets of rows.  Shared building blocks (the silver models and the star
schema) are common table expressions composed into each statement.
"""

from __future__ import annotations

_DMY = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")
_YMD = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
        "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")
_STAMP = "TIMESTAMP '2026-01-01 00:00:00'"


def dmy(c: str) -> str:
    return _DMY.format(c=c)


def ymd(c: str) -> str:
    return _YMD.format(c=c)


_CUSTOMER_ORDER = (f"{dmy('cst_create_date')} DESC NULLS LAST, cst_key ASC NULLS LAST, "
                   "cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, "
                   "cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST, cst_create_date ASC NULLS LAST")

LATEST_CUSTOMERS_CTE = f"""
latest_customers AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1)"""

SILVER_CUSTOMERS_CTE = f"""
s_customers AS (
  SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key, trim(cst_firstname) AS cst_firstname,
         trim(cst_lastname) AS cst_lastname,
         CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
           AS cst_marital_status,
         CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
         {dmy('cst_create_date')} AS cst_create_date,
         {_STAMP} AS dwh_create_date
  FROM latest_customers)"""

SILVER_PRODUCTS_CTE = f"""
s_products AS (
  SELECT CAST(prd_id AS BIGINT) AS prd_id,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) AS prd_end_dt,
         {_STAMP} AS dwh_create_date
  FROM crm_prd_info)"""

SILVER_SALES_CTE = f"""
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
         {ymd('sls_order_dt')} AS sls_order_dt, {ymd('sls_ship_dt')} AS sls_ship_dt,
         {ymd('sls_due_dt')} AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price > 0 THEN sls_price
              ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price,
         {_STAMP} AS dwh_create_date
  FROM crm_sales_details)"""

SILVER_DEMOGRAPHICS_CTE = f"""
s_demographics AS (
  SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
         {_STAMP} AS dwh_create_date
  FROM erp_cust_az12)"""

SILVER_LOCATIONS_CTE = f"""
s_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'N/A'
              WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
              ELSE cntry END AS cntry,
         {_STAMP} AS dwh_create_date
  FROM erp_loc_a101)"""

SILVER_CATEGORIES_CTE = f"""
s_categories AS (
  SELECT id, cat, subcat, maintenance, {_STAMP} AS dwh_create_date FROM erp_px_cat_g1v2)"""

SILVER_CTES = ",".join([LATEST_CUSTOMERS_CTE, SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE,
                        SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE, SILVER_CATEGORIES_CTE])

DIM_CUSTOMERS_CTE = """
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr IS NOT NULL AND upper(c.cst_gndr) <> 'N/A' THEN c.cst_gndr
              ELSE coalesce(d.gen, 'N/A') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM s_customers c
  LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
  LEFT JOIN s_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))),
d_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           gender ASC NULLS FIRST, country ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, marital_status ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows)"""

DIM_PRODUCTS_CTE = """
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM s_products p
  LEFT JOIN s_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
  WHERE p.prd_end_dt IS NULL),
d_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_id ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
           category ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
           cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows)"""

FACT_SALES_CTE = """
f_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price, p.category, c.country
  FROM s_sales s
  LEFT JOIN d_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
  LEFT JOIN d_customers c ON s.sls_cust_id = c.customer_id)"""

STAR_CTES = "WITH " + ",".join([SILVER_CTES, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FACT_SALES_CTE])
WITH_SILVER = "WITH " + SILVER_CTES

# ---------------------------------------------------------------- silver and gold models

SILVER_CUSTOMERS = WITH_SILVER + "\nSELECT * FROM s_customers"
SILVER_PRODUCTS = WITH_SILVER + "\nSELECT * FROM s_products"
SILVER_SALES = WITH_SILVER + "\nSELECT * FROM s_sales"
SILVER_DEMOGRAPHICS = WITH_SILVER + "\nSELECT * FROM s_demographics"
SILVER_LOCATIONS = WITH_SILVER + "\nSELECT * FROM s_locations"
SILVER_CATEGORIES = WITH_SILVER + "\nSELECT * FROM s_categories"

DIM_CUSTOMERS = STAR_CTES + """
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender,
       birthdate, create_date FROM d_customers"""

DIM_PRODUCTS = STAR_CTES + """
SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance,
       cost, product_line, start_date FROM d_products"""

FACT_SALES = STAR_CTES + """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM f_sales"""

SALES_BY_COUNTRY_CATEGORY = STAR_CTES + """
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS line_count
FROM f_sales GROUP BY country, category"""

# ---------------------------------------------------------------- cleansing rules on their own

KEEP_LATEST = "WITH " + LATEST_CUSTOMERS_CTE + "\nSELECT * FROM latest_customers"

RANK_BY_RECENCY = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS INTEGER) AS recency_rank
FROM crm_cust_info"""

DERIVE_END_DATES = """
SELECT prd_id, prd_key, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) AS derived_end_dt
FROM crm_prd_info"""

ASSIGN_SURROGATE_KEY = WITH_SILVER + """
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key FROM s_customers"""

PARSE_DMY_DATES = f"""
SELECT column_name, raw_text, {dmy('raw_text')} AS parsed, count(*) AS rows
FROM (SELECT 'cst_create_date' AS column_name, cst_create_date AS raw_text FROM crm_cust_info
      UNION ALL SELECT 'prd_end_dt', prd_end_dt FROM crm_prd_info) t
WHERE raw_text IS NOT NULL GROUP BY column_name, raw_text"""

PARSE_INT_DATES = f"""
SELECT column_name, raw_value, {ymd('raw_value')} AS parsed, count(*) AS rows
FROM (SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
      UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
      UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details) t
WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value"""

REPAIR_MEASURES = """
SELECT sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales_out,
       CASE WHEN sls_price > 0 THEN sls_price ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END
         AS price_out,
       count(*) AS rows
FROM crm_sales_details GROUP BY sls_sales, sls_quantity, sls_price"""

DECODE_CODES = """
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
         AS decoded, count(*) AS rows
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END, count(*)
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'prd_line', prd_line,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'N/A' END, count(*)
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'gen', gen,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END, count(*)
FROM erp_cust_az12 GROUP BY gen"""

STANDARDIZE_COUNTRIES = """
SELECT cntry AS raw_value,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'N/A'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS standardized,
       count(*) AS rows
FROM erp_loc_a101 GROUP BY cntry"""

ALIGN_CUSTOMER_IDS = """
WITH numbers AS (SELECT DISTINCT cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL),
clean_numbers AS (SELECT DISTINCT upper(rtrim(cst_key)) AS k FROM numbers)
SELECT 'erp_cust_az12' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE cid IN (SELECT cst_key FROM numbers)) AS matched_raw,
       count(*) FILTER (WHERE upper(rtrim(CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END))
                              IN (SELECT k FROM clean_numbers)) AS matched_clean
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', count(*),
       count(*) FILTER (WHERE cid IN (SELECT cst_key FROM numbers)),
       count(*) FILTER (WHERE upper(rtrim(replace(cid, '-', ''))) IN (SELECT k FROM clean_numbers))
FROM erp_loc_a101"""

PREVIEW_CHANGES = f"""
WITH pairs AS (
  SELECT 'cst_firstname' AS column_name, cst_firstname AS old_value, trim(cst_firstname) AS new_value
  FROM crm_cust_info
  UNION ALL SELECT 'cst_lastname', cst_lastname, trim(cst_lastname) FROM crm_cust_info
  UNION ALL SELECT 'cst_marital_status', cst_marital_status,
    CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
  FROM crm_cust_info
  UNION ALL SELECT 'cst_gndr', cst_gndr,
    CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END FROM crm_cust_info
  UNION ALL SELECT 'cst_create_date', cst_create_date, strftime({dmy('cst_create_date')}, '%Y-%m-%d')
  FROM crm_cust_info)
SELECT column_name, old_value, new_value, count(*) AS rows
FROM pairs WHERE old_value IS DISTINCT FROM new_value GROUP BY column_name, old_value, new_value"""

# ---------------------------------------------------------------- domains and key profiles

DISTINCT_VALUES = """
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, count(*) AS rows
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, count(*)
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY prd_line
UNION ALL SELECT 'crm_prd_info', 'cat_id', replace(substring(prd_key, 1, 5), '-', '_'), count(*)
FROM crm_prd_info GROUP BY replace(substring(prd_key, 1, 5), '-', '_')
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12 GROUP BY gen
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY cntry
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, count(*) FROM erp_px_cat_g1v2 GROUP BY cat
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat, count(*) FROM erp_px_cat_g1v2 GROUP BY subcat
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*)
FROM erp_px_cat_g1v2 GROUP BY maintenance"""

DISTINCT_COMBINATIONS = """
SELECT cst_marital_status, cst_gndr, count(*) AS rows FROM crm_cust_info GROUP BY cst_marital_status, cst_gndr"""

REPEATED_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
         sls_price
HAVING count(*) >= 2"""

PROFILE_DOMAINS = WITH_SILVER + """
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS rows
FROM s_customers GROUP BY cst_marital_status
UNION ALL SELECT 'prd_line', prd_line, count(*) FROM s_products GROUP BY prd_line
UNION ALL SELECT 'gen', gen, count(*) FROM s_demographics GROUP BY gen
UNION ALL SELECT 'cntry', cntry, count(*) FROM s_locations GROUP BY cntry
UNION ALL SELECT 'maintenance', maintenance, count(*) FROM s_categories GROUP BY maintenance"""

# ---------------------------------------------------------------- silver quality checks

CHECK_PRIMARY_KEY = """
SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS BIGINT) AS key_value, count(*) AS rows
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS BIGINT), count(*)
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""

CHECK_NOT_NULL = "SELECT * FROM crm_cust_info WHERE cst_id IS NULL"

CHECK_WHITESPACE = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
SELECT table_name, column_name, value, count(*) AS rows
FROM v WHERE starts_with(value, ' ') OR ends_with(value, ' ')
GROUP BY table_name, column_name, value"""

CHECK_NON_NEGATIVE = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"

CHECK_PERIOD_ORDER = f"""
WITH p AS (
  SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, {dmy('prd_end_dt')} AS bronze_end,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) AS silver_end
  FROM crm_prd_info)
SELECT 'bronze' AS layer, prd_id, prd_key, start_date, bronze_end AS end_date FROM p WHERE bronze_end < start_date
UNION ALL
SELECT 'silver', prd_id, prd_key, start_date, silver_end FROM p WHERE silver_end < start_date"""

CHECK_DATE_SEQUENCE = WITH_SILVER + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""

CHECK_INT_DATES = """
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details)
SELECT column_name, nullif(value, 0) AS shown_value, count(*) AS rows
FROM v
WHERE value <= 0 OR length(CAST(value AS VARCHAR)) <> 8 OR value > 20500101 OR value < 19000101
GROUP BY column_name, nullif(value, 0)"""

CHECK_DATE_RANGE = WITH_SILVER + """
SELECT DISTINCT bdate FROM s_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'"""

CHECK_MEASURES = WITH_SILVER + """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR sls_sales <> sls_quantity * sls_price"""

CHECK_JOIN_FANOUT = WITH_SILVER + """
SELECT 'customers' AS dimension, CAST(c.cst_id AS VARCHAR) AS business_key, count(*) AS rows
FROM s_customers c
LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN s_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
GROUP BY c.cst_id HAVING count(*) > 1
UNION ALL
SELECT 'products', p.prd_key, count(*)
FROM s_products p LEFT JOIN s_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key HAVING count(*) > 1"""

PROFILE_SOURCE_CONFLICTS = WITH_SILVER + """
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr IS NOT NULL AND upper(c.cst_gndr) <> 'N/A' THEN c.cst_gndr
            ELSE coalesce(d.gen, 'N/A') END AS resolved,
       count(*) AS rows
FROM s_customers c LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
GROUP BY c.cst_gndr, d.gen"""

# ---------------------------------------------------------------- referential checks

PRODUCTS_WITH_SALES = """
SELECT prd_id, prd_key, substring(prd_key, 7) AS product_code FROM crm_prd_info p
WHERE EXISTS (SELECT 1 FROM crm_sales_details s WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(substring(p.prd_key, 7))))"""

PRODUCTS_WITHOUT_CATEGORY = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info
WHERE upper(rtrim(replace(substring(prd_key, 1, 5), '-', '_'))) NOT IN (SELECT upper(rtrim(id)) FROM erp_px_cat_g1v2)
  AND prd_key IS NOT NULL"""

DEMOGRAPHICS_WITHOUT_CUSTOMER = "WITH " + LATEST_CUSTOMERS_CTE + """,
d AS (SELECT cid, CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS clean_cid, bdate, gen
      FROM erp_cust_az12)
SELECT cid, clean_cid, bdate, gen FROM d
WHERE upper(rtrim(clean_cid)) NOT IN (SELECT upper(rtrim(cst_key)) FROM latest_customers)
  AND clean_cid IS NOT NULL"""

LOCATIONS_WITHOUT_CUSTOMER = "WITH " + LATEST_CUSTOMERS_CTE + """,
l AS (SELECT cid, replace(cid, '-', '') AS clean_cid, cntry FROM erp_loc_a101)
SELECT cid, clean_cid, cntry FROM l
WHERE upper(rtrim(clean_cid)) NOT IN (SELECT upper(rtrim(cst_key)) FROM latest_customers)
  AND clean_cid IS NOT NULL"""

CATEGORIES_WITHOUT_PRODUCT = """
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE upper(rtrim(id)) NOT IN (SELECT upper(rtrim(replace(substring(prd_key, 1, 5), '-', '_'))) FROM crm_prd_info)
  AND id IS NOT NULL"""

SALES_WITH_UNKNOWN_KEYS = WITH_SILVER + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price
FROM crm_sales_details
WHERE coalesce(upper(rtrim(sls_prd_key)) NOT IN (SELECT upper(rtrim(prd_key)) FROM s_products), FALSE)
   OR coalesce(sls_cust_id NOT IN (SELECT cst_id FROM s_customers), FALSE)"""

# ---------------------------------------------------------------- gold checks and reports

CHECK_UNIQUE_KEY = STAR_CTES + """
SELECT 'dim_customers' AS dimension, customer_key AS key_value, count(*) AS duplicate_count
FROM d_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM d_products GROUP BY product_key HAVING count(*) > 1"""

CHECK_STAR_INTEGRITY = STAR_CTES + """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM f_sales f
WHERE product_key IS NULL OR customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM d_products p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (SELECT 1 FROM d_customers c WHERE c.customer_key = f.customer_key)"""

GOLD_QUALITY_CHECKS = STAR_CTES + """,
checks AS (
  SELECT 'dim_customers_key_unique' AS check_name,
         (SELECT count(*) FROM (SELECT customer_key FROM d_customers GROUP BY customer_key HAVING count(*) > 1))
           AS violations
  UNION ALL
  SELECT 'dim_products_key_unique',
         (SELECT count(*) FROM (SELECT product_key FROM d_products GROUP BY product_key HAVING count(*) > 1))
  UNION ALL
  SELECT 'fact_dimension_integrity',
         (SELECT count(*) FROM f_sales f
          WHERE product_key IS NULL OR customer_key IS NULL
             OR NOT EXISTS (SELECT 1 FROM d_products p WHERE p.product_key = f.product_key)
             OR NOT EXISTS (SELECT 1 FROM d_customers c WHERE c.customer_key = f.customer_key)))
SELECT check_name, violations, violations = 0 AS passed FROM checks"""

REPORT_CUSTOMER_BEHAVIOR = STAR_CTES + """
SELECT c.customer_key, c.customer_id, c.customer_number,
       count(DISTINCT f.order_number) AS orders,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM d_customers c LEFT JOIN f_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id, c.customer_number"""

_PRODUCT_TOTALS_CTE = """,
product_totals AS (
  SELECT p.product_key, p.product_number, p.category,
         count(DISTINCT f.order_number) AS orders,
         count(DISTINCT f.customer_key) AS customers,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity
  FROM d_products p LEFT JOIN f_sales f ON f.product_key = p.product_key
  GROUP BY p.product_key, p.product_number, p.category)"""

REPORT_PRODUCT_PERFORMANCE = STAR_CTES + _PRODUCT_TOTALS_CTE + """
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS category_rank
FROM product_totals"""

TOP_PRODUCTS_PER_CATEGORY = STAR_CTES + _PRODUCT_TOTALS_CTE + """
SELECT category, position, product_key, product_number, total_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key ASC) AS INTEGER)
           AS position
  FROM product_totals) t
WHERE position <= 3"""

REPORT_SALES_TRENDS = STAR_CTES + """,
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
         count(DISTINCT order_number) AS orders
  FROM f_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month_start, total_sales, orders,
       CAST(sum(total_sales) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total,
       CAST(total_sales - lag(total_sales) OVER (ORDER BY month_start) AS BIGINT) AS change_from_previous
FROM monthly"""

CUSTOMERS_BY_COUNTRY_GENDER = STAR_CTES + """
SELECT country, gender, count(DISTINCT customer_id) AS customers FROM d_customers GROUP BY country, gender"""

ORDER_TOTALS = WITH_SILVER + """
SELECT sls_ord_num, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT sls_cust_id) AS customers, min(sls_order_dt) AS order_date
FROM s_sales GROUP BY sls_ord_num"""

# Query name to reference statement, for every query that has one.
SALES_BY_MONTH_CATEGORY = STAR_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, category,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales, count(*) AS line_count,
       count(DISTINCT order_number) AS orders
FROM f_sales WHERE order_date IS NOT NULL GROUP BY 1, category"""

CUSTOMER_RETENTION_BY_COHORT = WITH_SILVER + """,
active AS (
  SELECT DISTINCT sls_cust_id AS customer_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month_start
  FROM s_sales
  WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM s_customers)),
first AS (SELECT customer_id, min(month_start) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, a.month_start,
       CAST(date_diff('month', f.cohort_month, a.month_start) AS INTEGER) AS months_since_first,
       count(*) AS customers, s.cohort_size
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, a.month_start, s.cohort_size"""


PRODUCT_VERSION_HISTORY = """
WITH v AS (SELECT prd_key, prd_id, prd_nm, prd_start_dt, CAST(coalesce(prd_cost, 0) AS INTEGER) AS cost
           FROM crm_prd_info)
SELECT prd_key, CAST(row_number() OVER w AS INTEGER) AS version, prd_id,
       CAST(prd_start_dt AS DATE) AS start_date, CAST(lead(prd_start_dt) OVER w AS DATE) AS end_date,
       CAST(date_diff('day', CAST(prd_start_dt AS DATE), CAST(lead(prd_start_dt) OVER w AS DATE)) AS INTEGER)
         AS days_valid,
       cost, lag(cost) OVER w AS previous_cost, cost - lag(cost) OVER w AS cost_change
FROM v
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                               cost ASC NULLS FIRST, prd_nm ASC NULLS FIRST)"""

PROFIT_BY_CATEGORY = WITH_SILVER + """,
lines AS (SELECT row_number() OVER () AS line, * FROM s_sales),
costed AS (
  SELECT l.*, p.cat_id, p.prd_cost, p.prd_id,
         row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST) AS choice
  FROM lines l LEFT JOIN s_products p
    ON upper(rtrim(p.prd_key)) = upper(rtrim(l.sls_prd_key)) AND p.prd_start_dt <= l.sls_order_dt
   AND (p.prd_end_dt IS NULL OR p.prd_end_dt > l.sls_order_dt))
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, cat_id AS category_id, count(*) AS lines,
       CAST(coalesce(sum(sls_sales) FILTER (sls_quantity IS NOT NULL), 0) AS BIGINT) AS total_sales,
       CAST(CASE WHEN count(prd_id) > 0 THEN coalesce(sum(sls_quantity * prd_cost) FILTER (sls_sales IS NOT NULL), 0) END AS BIGINT) AS total_cost,
       total_sales - total_cost AS profit
FROM costed WHERE choice = 1 GROUP BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key)) AS p FROM crm_sales_details WHERE rtrim(sls_prd_key) <> ''),
counts AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM items x JOIN items y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_together, pairs.n / ca.n AS confidence_ab, pairs.n / cb.n AS confidence_ba,
       pairs.n * (SELECT count(DISTINCT o) FROM items) / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.p = a JOIN counts cb ON cb.p = b"""

BY_QUERY = {
    "profit_by_category": PROFIT_BY_CATEGORY,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "silver_customers": SILVER_CUSTOMERS,
    "silver_products": SILVER_PRODUCTS,
    "silver_sales": SILVER_SALES,
    "silver_demographics": SILVER_DEMOGRAPHICS,
    "silver_locations": SILVER_LOCATIONS,
    "silver_categories": SILVER_CATEGORIES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
    "sales_by_country_category": SALES_BY_COUNTRY_CATEGORY,
    "keep_latest": KEEP_LATEST,
    "rank_by_recency": RANK_BY_RECENCY,
    "derive_end_dates": DERIVE_END_DATES,
    "assign_surrogate_key": ASSIGN_SURROGATE_KEY,
    "parse_dmy_dates": PARSE_DMY_DATES,
    "parse_int_dates": PARSE_INT_DATES,
    "repair_measures": REPAIR_MEASURES,
    "decode_codes": DECODE_CODES,
    "standardize_countries": STANDARDIZE_COUNTRIES,
    "align_customer_ids": ALIGN_CUSTOMER_IDS,
    "preview_changes": PREVIEW_CHANGES,
    "distinct_values": DISTINCT_VALUES,
    "distinct_combinations": DISTINCT_COMBINATIONS,
    "repeated_sales_lines": REPEATED_SALES_LINES,
    "profile_domains": PROFILE_DOMAINS,
    "check_primary_key": CHECK_PRIMARY_KEY,
    "check_not_null": CHECK_NOT_NULL,
    "check_whitespace": CHECK_WHITESPACE,
    "check_non_negative": CHECK_NON_NEGATIVE,
    "check_period_order": CHECK_PERIOD_ORDER,
    "check_date_sequence": CHECK_DATE_SEQUENCE,
    "check_int_dates": CHECK_INT_DATES,
    "check_date_range": CHECK_DATE_RANGE,
    "check_measures": CHECK_MEASURES,
    "check_join_fanout": CHECK_JOIN_FANOUT,
    "profile_source_conflicts": PROFILE_SOURCE_CONFLICTS,
    "products_with_sales": PRODUCTS_WITH_SALES,
    "products_without_category": PRODUCTS_WITHOUT_CATEGORY,
    "demographics_without_customer": DEMOGRAPHICS_WITHOUT_CUSTOMER,
    "locations_without_customer": LOCATIONS_WITHOUT_CUSTOMER,
    "categories_without_product": CATEGORIES_WITHOUT_PRODUCT,
    "sales_with_unknown_keys": SALES_WITH_UNKNOWN_KEYS,
    "check_unique_key": CHECK_UNIQUE_KEY,
    "check_star_integrity": CHECK_STAR_INTEGRITY,
    "gold_quality_checks": GOLD_QUALITY_CHECKS,
    "report_customer_behavior": REPORT_CUSTOMER_BEHAVIOR,
    "report_product_performance": REPORT_PRODUCT_PERFORMANCE,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "report_sales_trends": REPORT_SALES_TRENDS,
    "customers_by_country_gender": CUSTOMERS_BY_COUNTRY_GENDER,
    "order_totals": ORDER_TOTALS,
    "sales_by_month_category": SALES_BY_MONTH_CATEGORY,
    "customer_retention_by_cohort": CUSTOMER_RETENTION_BY_COHORT,
    "product_version_history": PRODUCT_VERSION_HISTORY,
}
