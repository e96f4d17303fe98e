"""What tables say about themselves: references between columns, likely meant codes, shifted distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import match_key
from starloom.operators.windows import running_totals
from starloom.session import stage_table


def _cells(tables: dict[str, DataFrame], value) -> DataFrame:
    """One row per table, column and value with its number of ``rows``; ``value`` makes a value from column and type.

    Values are counted by the number of their column, as names and types beside each value would take
    more memory than the values; columns ``table_name``, ``column_name`` and ``type`` are added to the counts.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("at"), value(F.col(f.name), f.dataType).alias("value")) for i, f in enumerate(fields)])))
        of_column = lambda texts: F.get(F.array(*map(F.lit, texts)), F.col("at"))
        frames.append(cells.groupBy("at", "value").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), of_column([f.name for f in fields]).alias("column_name"),
            of_column([_type_name(f.dataType) for f in fields]).alias("type"), "value", "rows"))
    return reduce(DataFrame.unionByName, frames)


def _type_name(kind: T.DataType) -> str:
    """The name of a type; whole numbers are one type."""
    return "whole" if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) else kind.simpleString()


def column_references(tables: dict[str, DataFrame]) -> DataFrame:
    """How many values of each column occur in each other column of the same type, in one table or two.

    Whole numbers are one type; text is compared without trailing spaces, case
    ignored.  One row per ordered pair of columns that share a value: the referring ``from_table`` and
    ``from_column``, ``to_table`` and ``to_column``, ``from_values`` (distinct values), ``found`` (those that the
    other column has), ``share``, and whether each column is a key, without NULL or repeated value.

    The tables are read once, and their counted values stored.  Each value meets the list of columns that hold it, so
    no two columns are ever joined.
    """
    def value(column: Column, kind: T.DataType) -> Column:
        return match_key(column) if isinstance(kind, T.StringType) else column.cast("string")

    counts = stage_table(_cells(tables, value), "value_counts")
    about = counts.groupBy("table_name", "column_name").agg(
        F.count("value").alias("n"), (F.count_if((F.col("rows") > 1) | F.col("value").isNull()) == 0).alias("is_key"))  # a row per column
    held = counts.where("value is not null").groupBy("type", "value").agg(F.collect_list(F.struct("table_name", "column_name")).alias("columns"))
    pairs = held.where(F.size("columns") > 1).select(F.explode("columns").alias("from"), "columns").select("from", F.explode("columns").alias("to")) \
        .where(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.count("*").alias("found"))
    side = lambda name: about.select(F.struct("table_name", "column_name").alias(name), F.col("n").alias(f"{name}_values"), F.col("is_key").alias(f"{name}_is_key"))
    return pairs.join(side("from"), "from").join(side("to"), "to").select(
        F.col("from.table_name").alias("from_table"), F.col("from.column_name").alias("from_column"), F.col("to.table_name").alias("to_table"),
        F.col("to.column_name").alias("to_column"), "from_values", "found", (F.col("found") / F.col("from_values")).alias("share"), "from_is_key", "to_is_key")


def _shortened(text: Column) -> Column:
    """The text with each one of its characters left out in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def nearest_codes(unknown: DataFrame, known: DataFrame, code: str = "code") -> DataFrame:
    """For each distinct unknown code, the known codes that turn into it with the fewest edits, one or two.

    An edit inserts, removes or replaces one character.  Returns ``code``,
    ``suggested`` and ``edits``; codes without a known one that near are left out.

    Codes within two edits have a text in common that each becomes by leaving
    out up to two characters.  Codes are listed under all such texts, so that only those that share one are compared.
    """
    def listed(df: DataFrame, name: str) -> DataFrame:
        once = df.select(F.col(code).alias(name)).distinct().withColumn("once", _shortened(F.col(name)))
        texts = F.concat(F.array(name), "once", F.flatten(F.transform("once", _shortened)))
        return once.select(name, F.explode(F.array_distinct(texts)).alias("text"))

    pairs = listed(unknown, "unknown").join(listed(known, "suggested"), "text").select("unknown", "suggested").distinct() \
        .withColumn("edits", F.levenshtein("unknown", "suggested", 2)).where("edits >= 1")
    fewest = pairs.groupBy("unknown").agg(F.min("edits").alias("edits"))
    return pairs.join(fewest, ["unknown", "edits"]).select(F.col("unknown").alias(code), "suggested", "edits")


def distribution_drift(stored: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> DataFrame:
    """Test for each column whether delivered values are distributed differently from stored ones.

    This is the two-sample Kolmogorov-Smirnov test at the 1% level: ``distance`` is the greatest
    difference between the shares of rows with a value up to some value.  NULL is the lowest value, text is
    ordered by code point.  Tables with rows on one side only are left out.

    Values are counted first, reading each table once, and the counts stored; the running totals over them are spread over many tasks, also for a
    column of many values.
    """
    def value(column: Column, kind: T.DataType) -> Column:
        number = column.cast("double") if isinstance(kind, (T.FloatType, T.DoubleType)) else F.lit(None).cast("double")
        whole = {T.DateType: F.unix_date, T.TimestampNTZType: lambda c: F.unix_micros(c.cast("timestamp"))}.get(
            type(kind), lambda c: c.cast("bigint"))(column) if not isinstance(kind, (T.StringType, T.FloatType, T.DoubleType)) else F.lit(None).cast("bigint")
        text = column if isinstance(kind, T.StringType) else F.lit(None).cast("string")
        return F.struct(column.isNotNull().alias("present"), number.alias("number"), whole.cast("bigint").alias("whole"), text.alias("text"))

    sides = [_cells(tables, value).withColumn(name, F.col("rows")) for name, tables in (("stored", stored), ("delivered", delivered))]
    counts = stage_table(sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("table_name", "column_name", "value").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("stored", "delivered")]), "value_counts")
    columns = ["table_name", "column_name"]
    reached = running_totals(counts, columns, [F.col("value")], ["stored", "delivered"])
    rows = counts.groupBy(*columns).agg(F.sum("stored").alias("stored_rows"), F.sum("delivered").alias("delivered_rows"))  # a row per column
    n, m = F.col("stored_rows"), F.col("delivered_rows")
    found = reached.join(rows.where((n > 0) & (m > 0)), columns).groupBy(*columns, "stored_rows", "delivered_rows").agg(
        F.max(F.abs(F.col("stored") / n - F.col("delivered") / m)).alias("distance"))
    return found.withColumn("drifted", F.col("distance") > 1.628 * F.sqrt((n + m) / (n.cast("double") * m)))
