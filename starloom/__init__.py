"""starloom: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer and published as a star schema (gold) of customers, products
and sales, with data-quality checks and reports over every layer.  All
operators are ``DataFrame -> DataFrame`` functions built from Spark's own
expressions, so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
