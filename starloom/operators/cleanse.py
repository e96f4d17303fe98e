"""Operators on whole tables: declared types, load stamps, lineage and previews of changed rules.

The cleansing rules themselves are column expressions in :mod:`starloom.functions`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_stamp(loaded_at: dt.datetime | Column | None) -> Column:
    """The ``dwh_create_date`` value: a fixed time, a column, or the current local time."""
    if loaded_at is None:
        return F.localtimestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp_ntz")
    return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def preview_changes(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Old and new values side by side for proposed rules, with row counts.

    ``rules`` maps a column name to the expression that would replace it.  One
    pass over ``df`` emits (column, old, new) for every row and rule where the
    value would change, including a change to or from NULL.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("old_value"),
                 new.cast("string").alias("new_value"))
        for name, new in rules.items()])
    changes = df.select(F.inline(pairs)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changes.groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("rows"))


def add_lineage(df: DataFrame, source_system: str | Column, loaded_at: dt.datetime | Column | None = None,
                file_col: str = "source_file") -> DataFrame:
    """Tag rows read from files with their source system, file path and load time.

    ``df`` must come straight from a file read so Spark's hidden ``_metadata``
    column is available.
    """
    system = source_system if isinstance(source_system, Column) else F.lit(source_system)
    return df.select("*", system.alias("source_system"), F.col("_metadata.file_path").alias(file_col),
                     load_stamp(loaded_at).alias("loaded_at"))
