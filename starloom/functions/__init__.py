"""Column expressions shared by the operators: codes, keys, dates and measures.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions, so they stay inside whole-stage code generation.
"""

from starloom.functions.codes import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, MISSING, PRODUCT_LINE,
    code_of, decode, decode_synonyms, standardize,
)
from starloom.functions.dates import (
    DMY_FORMAT, null_after, parse_dmy, parse_int_date, parse_iso_date, parse_iso_timestamp,
)
from starloom.functions.keys import category_id, match_key, product_code, remove_all, strip_prefix
from starloom.functions.measures import repaired_price, repaired_sales

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "MISSING", "PRODUCT_LINE",
    "code_of", "decode", "decode_synonyms", "standardize",
    "DMY_FORMAT", "null_after", "parse_dmy", "parse_int_date", "parse_iso_date",
    "parse_iso_timestamp",
    "category_id", "match_key", "product_code", "remove_all", "strip_prefix",
    "repaired_price", "repaired_sales",
]
