"""Business-key expressions: join normalization and key reshaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(col: Column) -> Column:
    """Form in which text business keys are compared across systems.

    Trailing spaces are ignored and case does not matter, so ``'cu1 '`` and
    ``'CU1'`` join.  Leading spaces still count.
    """
    return F.upper(F.rtrim(col))


def strip_prefix(col: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched with case ignored."""
    return F.when(F.upper(col).startswith(prefix.upper()),
                  F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def remove_all(col: Column, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(col, F.lit(text), F.lit(""))


def category_id(prd_key: Column) -> Column:
    """Category id of a CRM product key: its first five characters, '-' written '_'."""
    return F.replace(F.substring(prd_key, 1, 5), F.lit("-"), F.lit("_"))


def product_code(prd_key: Column) -> Column:
    """Product code of a CRM product key: its characters from the seventh on."""
    return F.substr(prd_key, F.lit(7))
