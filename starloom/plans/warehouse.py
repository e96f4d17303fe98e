"""The warehouse built in memory from extract tables: silver and gold as DataFrames.

Query functions call :func:`star` to get every layer from the six extracts of
a data folder without writing anything; the load jobs in
:mod:`starloom.plans.jobs` write the same models to a warehouse root.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import customer_rows, dim_customers, dim_products, fact_sales, product_rows
from starloom.plans.silver import build_silver
from starloom.sources.tables import read_extracts

# Reference day for date rules and the load time stamped by query functions.
AS_OF = dt.date(2026, 1, 1)
LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


@dataclass
class Star:
    """Every layer of the warehouse, keyed by bronze table name for bronze and silver."""

    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    _dim_customers: DataFrame | None = None
    _dim_products: DataFrame | None = None

    @property
    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers = dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
        return self._dim_customers

    @property
    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            s = self.silver
            self._dim_products = dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        return self._dim_products

    @property
    def customer_rows(self) -> DataFrame:
        """Customer dimension rows without surrogate keys."""
        s = self.silver
        return customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    @property
    def product_rows(self) -> DataFrame:
        """Product dimension rows without surrogate keys."""
        s = self.silver
        return product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])

    def fact_sales(self, product_attributes: tuple[str, ...] = (),
                   customer_attributes: tuple[str, ...] = ()) -> DataFrame:
        """The sales fact with surrogate keys, plus any dimension columns to carry."""
        return fact_sales(self.silver["crm_sales_details"], self.dim_products, self.dim_customers,
                          product_attributes, customer_attributes)

    def fact_lines(self, product_attributes: tuple[str, ...] = (),
                   customer_attributes: tuple[str, ...] = ()) -> DataFrame:
        """The fact's lines, same multiplicity, without surrogate keys: for reports that show none."""
        return fact_sales(self.silver["crm_sales_details"], self.product_rows, self.customer_rows,
                          product_attributes, customer_attributes)


def star(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
         loaded_at: dt.datetime = LOADED_AT) -> Star:
    """Bronze, silver and gold over the extracts of ``data_dir``; dimensions are built on first use."""
    bronze = read_extracts(spark, data_dir)
    return Star(bronze=bronze, silver=build_silver(bronze, as_of, loaded_at))
