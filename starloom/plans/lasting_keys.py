"""Surrogate keys that last from load to load: a stored map gives every member its key once and for all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import product_code
from starloom.operators.windows import assign_surrogate_key
from starloom.sources.tables import Change

#: Names of the dimensions' key maps.
KEY_MAPS = {"dim_customers": "customer_keys", "dim_products": "product_keys"}


def extend_key_map(change: Change, name: str, members: DataFrame, order: Sequence[Column], load: int) -> int:
    """Give the new ones among distinct ``members`` (column ``member``) the keys after the highest stored one, in ``order``.

    The map is gold table ``name`` with ``member``, ``surrogate_key`` and ``first_load``; it only
    ever grows, and only by the new members.  Returns their number.
    """
    highest = 0
    if change.has("gold", name):
        stored = change.scan("gold", name)
        members = members.join(stored.select("member"), "member", "left_anti")
        highest = stored.agg(F.max("surrogate_key")).first()[0] or 0
    keyed = assign_surrogate_key(members, "number", order)
    return change.add(keyed.select("member", (F.col("number") + highest).alias("surrogate_key"), F.lit(load).alias("first_load")), "gold", name)


def extend_keys(change: Change, customers: DataFrame, products: DataFrame, load: int) -> None:
    """Give new customers and products of a load their lasting keys.

    ``customers`` and ``products`` are raw CRM tables.  Customers are known by
    ``cst_id`` and numbered in its order, products by their full ``prd_key`` and numbered by
    the start of their newest version, then the product code.  Rows without id or key get none.
    """
    ids = customers.where("cst_id is not null").select("cst_id", F.col("cst_id").cast("string").alias("member")).distinct()
    extend_key_map(change, KEY_MAPS["dim_customers"], ids, [F.col("cst_id")], load)
    version = F.struct(F.col("prd_start_dt").isNotNull(), "prd_start_dt", F.col("prd_id").isNotNull(), "prd_id")
    newest = products.where("prd_key is not null").groupBy(F.col("prd_key").alias("member")).agg(
        F.max_by("prd_start_dt", version).cast("date").alias("start"))
    order = [F.col("start").asc_nulls_first(), product_code(F.col("member")).asc_nulls_first(), F.col("member").asc()]
    extend_key_map(change, KEY_MAPS["dim_products"], newest, order, load)


def key_maps(change: Change) -> DataFrame:
    """All members of both dimensions with their keys and the load that brought them."""
    customers, products = (change.scan("gold", table).select(F.lit(dimension).alias("dimension"), "member", "surrogate_key", "first_load")
                           for dimension, table in KEY_MAPS.items())
    return customers.unionByName(products)
