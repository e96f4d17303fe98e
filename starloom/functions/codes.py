"""Code decoding and value standardization.

Codes are compared after trimming outer spaces and upper-casing, so ``' m'``,
``'M'`` and ``'m '`` decode alike.  The mappings below are the warehouse's
business vocabulary and are kept as data so they can be reviewed in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label used for every unknown, blank or missing code.
MISSING = "N/A"

# Marital status codes of CRM customers.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# Gender codes of CRM customers.
CRM_GENDER = {"F": "Female", "M": "Male"}

# Product line codes of CRM products.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings, many codes per label.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# ERP country codes that map to a standard name; other names pass through.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def code_of(col: Column) -> Column:
    """The comparable form of a code: outer spaces removed, upper case."""
    return F.upper(F.trim(col))


def decode(col: Column, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Closed mapping of a code to its label; anything else, NULL included, is ``default``."""
    code = code_of(col)
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def decode_synonyms(col: Column, labels: Mapping[str, Sequence[str]], default: str = MISSING) -> Column:
    """Many-to-one mapping: a label for each list of codes, else ``default``."""
    code = code_of(col)
    expr = None
    for label, codes in labels.items():
        cond = code.isin([c.upper() for c in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def standardize(col: Column, aliases: Mapping[str, Sequence[str]], missing: str = MISSING,
                trim_unmapped: bool = False) -> Column:
    """Open mapping: aliases become their standard name, blank or NULL becomes ``missing``.

    Values that match no alias pass through exactly as stored, outer spaces
    kept, unless ``trim_unmapped`` asks for them to be trimmed.
    """
    code = code_of(col)
    expr = F.when(col.isNull() | (code == F.lit("")), F.lit(missing))
    for name, codes in aliases.items():
        expr = expr.when(code.isin([c.upper() for c in codes]), F.lit(name))
    return expr.otherwise(F.trim(col) if trim_unmapped else col)
