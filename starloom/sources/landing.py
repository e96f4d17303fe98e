"""Delivered CSV files as raw text lines: parsing, validation, ingestion.

A landing table holds one row per delivered line (file name, 1-based line
number, text).  Each line is split into fields on commas outside double
quotes, judged against the schema of the bronze table its file kind names,
and either loaded as a typed row or quarantined with a reason.  Every step is
a projection or aggregation over the lines, so files of any size spread over
the whole cluster; no file is ever read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import parse_iso_date, parse_iso_timestamp
from starloom.schemas import BRONZE, TEXT_WIDTH

# A field that starts with a quote goes on to the closing quote and the next comma; one that is never closed, to the end.
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_INTEGER_TEXT = r"^-?[0-9]+$"

# File kind of each bronze table: its name without the source-system prefix.
KIND_TABLES = {name.split("_", 1)[1]: name for name in BRONZE}


def file_kind(file_name: Column) -> Column:
    """The kind of a delivered file: its base name before the last underscore."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_extract(base, r"^(.*)_[^_]*$", 1)


def kind_table(kind: Column) -> Column:
    """The bronze table a file kind loads into, NULL for an unknown kind."""
    expr = None
    for k, table in KIND_TABLES.items():
        expr = F.when(kind == k, F.lit(table)) if expr is None else expr.when(kind == k, F.lit(table))
    return expr


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    rest = F.substr(field, F.length(inner) + 3)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of a CSV line: split outside quotes, enclosing quotes removed.

    A quote counts only at the start of a field.  Without its closing quote, the
    field takes the rest of the line.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when empty or absent."""
    v = F.get(fields, i)
    return F.when(v != F.lit(""), v)


def _converts(v: Column, dtype: T.DataType) -> Column:
    """True when a non-NULL field converts to ``dtype`` (text always converts)."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return v.rlike(_INTEGER_TEXT) & v.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.DateType):
        return parse_iso_date(v).isNotNull()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_iso_timestamp(v).isNotNull()
    return F.lit(True)


def _typed(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return v.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(v)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_iso_timestamp(v)
    return v


def _problems(fields: Column, schema: T.StructType) -> Column:
    """Array of the reasons a line fails ``schema``; empty when it is valid."""
    n = len(schema.fields)
    checks = [F.when(F.size(fields) != n,
                     F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string")))]
    for i, f in enumerate(schema.fields):
        v = _field(fields, i)
        if isinstance(f.dataType, T.StringType):
            checks.append(F.when(F.length(v) > TEXT_WIDTH, F.lit(f"{f.name}: longer than {TEXT_WIDTH}")))
        else:
            checks.append(F.when(v.isNotNull() & ~_converts(v, f.dataType),
                                 F.lit(f"{f.name}: not a {f.dataType.simpleString()}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def line_problems() -> Column:
    """The problems of a line's ``fields`` by the schema of its ``table_name``."""
    problems = F.when(F.col("table_name").isNull(), F.array(F.lit("unknown file kind")))
    for table, schema in BRONZE.items():
        problems = problems.when(F.col("table_name") == table, _problems(F.col("fields"), schema))
    return problems


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with their kind, target table, fields, validity and reason.

    Columns: file_name, line_no, line, table_name, fields, valid, reason.  The
    header line of each file stays, with ``valid`` NULL, so that a file without data still counts.
    """
    with_kind = lines.select("file_name", "line_no", "line",
                            kind_table(file_kind(F.col("file_name"))).alias("table_name"),
                            split_fields(F.col("line")).alias("fields"))
    judged = with_kind.withColumn("_problems", line_problems())
    return judged.select(
        "file_name", "line_no", "line", "table_name", "fields",
        F.when(F.col("line_no") > 1, F.size("_problems") == 0).alias("valid"),
        F.when((F.col("line_no") > 1) & (F.size("_problems") > 0), F.array_join("_problems", "; ")).alias("reason"),
    )


def typed_rows(parsed: DataFrame, table_name: str) -> DataFrame:
    """Valid lines of one bronze table as typed rows; empty fields become NULL."""
    schema = BRONZE[table_name]
    mine = parsed.where((F.col("table_name") == table_name) & F.col("valid"))
    return mine.select(*[_typed(_field(F.col("fields"), i), f.dataType).alias(f.name)
                         for i, f in enumerate(schema.fields)])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "table_name", "reason")


def landing_counts(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, loaded lines and quarantined lines."""
    return parsed.groupBy("file_name").agg(
        F.count("valid").alias("data_lines"),
        F.count_if(F.col("valid")).alias("loaded"),
        F.count_if(~F.col("valid")).alias("quarantined"),
    )


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines after the header, lines a load accepts, the difference, and completeness."""
    missing = F.col("data_lines") - F.col("loaded")
    return landing_counts(parse_landing_lines(lines)).select(
        "file_name", F.col("data_lines").alias("file_lines"), F.col("loaded").alias("loaded_rows"),
        missing.alias("missing_rows"), (missing == 0).alias("complete"))


def schema_columns(spark: SparkSession) -> DataFrame:
    """One row per bronze table column: table_name, position, column_name, type name."""
    rows = [(table, i, f.name, f.dataType.simpleString())
            for table, schema in BRONZE.items() for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, pos int, column_name string, type string")


def field_profile(lines: DataFrame) -> DataFrame:
    """Per file and schema column: empty, unconvertible and over-wide field counts.

    Fields beyond the schema are ignored and missing fields count as empty;
    every column of every file appears, zero counts included.
    """
    spark = lines.sparkSession
    spec = schema_columns(spark)
    width = F.when(F.col("table_name").isNull(), F.lit(0))
    for table, schema in BRONZE.items():
        width = width.when(F.col("table_name") == table, F.lit(len(schema.fields)))
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", kind_table(file_kind(F.col("file_name"))).alias("table_name"),
        split_fields(F.col("line")).alias("fields"))
    cells = data.select("file_name", "table_name", "fields",
                        F.explode(F.sequence(F.lit(0), width - 1)).alias("pos"))
    # The column list is bounded by the schemas, not by the data.
    typed = cells.join(F.broadcast(spec), ["table_name", "pos"]).select(
        "file_name", "column_name", "type", F.get(F.col("fields"), F.col("pos")).alias("v"))
    empty = F.col("v").isNull() | (F.col("v") == F.lit(""))
    convertible = F.when(F.col("type").isin("int", "bigint"),
                         F.col("v").rlike(_INTEGER_TEXT) & F.col("v").try_cast("bigint").isNotNull()
                         & ((F.col("type") == "bigint") | F.col("v").try_cast("int").isNotNull()))
    convertible = convertible.when(F.col("type") == "date", parse_iso_date(F.col("v")).isNotNull())
    convertible = convertible.when(F.col("type").startswith("timestamp"),
                                   parse_iso_timestamp(F.col("v")).isNotNull()).otherwise(F.lit(True))
    counts = typed.groupBy("file_name", "column_name").agg(
        F.count_if(empty).alias("empty_values"),
        F.count_if(~empty & ~convertible).alias("unconvertible_values"),
        F.count_if(F.length(F.col("v")) > TEXT_WIDTH).alias("overwide_values"))
    files = lines.select("file_name", kind_table(file_kind(F.col("file_name"))).alias("table_name")).distinct()
    grid = files.join(F.broadcast(spec.select("table_name", "column_name")), "table_name")
    out = grid.join(counts, ["file_name", "column_name"], "left")
    return out.select("file_name", "column_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("empty_values", "unconvertible_values", "overwide_values")])
