"""Delivered lines with one field too few or too many, put back in order.

The valid lines of a delivery show what the values of each column look like.
A shifted line is read in every way that leaves one column out, or one field
aside; the way whose fields look most like their columns wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import BRONZE
from starloom.sources.landing import line_problems

#: Looks that fewer of a column's valid values share are not kept, so a column has 100 at most; they count as ``RARE_SHARE``.
LEAST_SHARE, RARE_SHARE = 0.01, 0.001
#: How many times as likely as any other reading the best one must be.
CLEAR = 4.0


def value_look(value: Column) -> Column:
    """What a value looks like: each digit as 9, each run of letters as a, the rest as it is."""
    return F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a")


def column_looks(parsed: DataFrame) -> DataFrame:
    """Per table, ``looks``: the share of valid lines for each column number and look of its value, as ``3:9999``."""
    values = parsed.where("valid").select("table_name", F.posexplode("fields").alias("pos", "value"))
    counts = values.groupBy("table_name", "pos", value_look(F.col("value")).alias("look")).count()
    totals = parsed.where("valid").groupBy("table_name").agg(F.count("*").alias("lines"))
    shares = counts.join(F.broadcast(totals), "table_name").withColumn("share", F.col("count") / F.col("lines")).where(F.col("share") >= LEAST_SHARE)
    return shares.groupBy("table_name").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "pos", "look"), "share"))).alias("looks"))


def repair_shifted_lines(parsed: DataFrame) -> DataFrame:
    """The lines of ``parsed`` (see ``parse_landing_lines``) that have one field too few or too many, repaired where one way is clear.

    Columns as in ``parsed``, and ``change``: what was done, as ``no sls_price`` or ``without field 4``.  A repaired line is
    valid, its missing field empty, so that ``typed_rows`` loads it.  If several readings are about as likely
    (say, one of three dates is missing), or the best one breaks the schema, the line keeps its fields and stays
    invalid.  Empty lines, and lines of unknown files, are not returned.
    """
    width, names = F.lit(None).cast("int"), F.lit(None).cast("array<string>")
    for table, schema in BRONZE.items():
        width = F.when(F.col("table_name") == table, len(schema)).otherwise(width)
        names = F.when(F.col("table_name") == table, F.array(*map(F.lit, schema.names))).otherwise(names)
    shifted = parsed.where(~F.col("valid") & (F.trim("line") != "")).withColumns({"_width": width, "_names": names}) \
        .where(F.abs(F.size("fields") - F.col("_width")) == 1)
    fields, too_few = F.col("fields"), F.size("fields") < F.col("_width")

    def reading(k: Column) -> Column:
        rest = F.slice(fields, k + F.when(too_few, 1).otherwise(2), F.size(fields))
        return F.concat(F.slice(fields, F.lit(1), k), F.when(too_few, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")), rest)

    def likeness(values: Column) -> Column:
        shares = F.transform(values, lambda v, i: F.coalesce(
            F.try_element_at("looks", F.concat_ws(":", i.cast("string"), value_look(v))), F.lit(RARE_SHARE)))
        return F.aggregate(shares, F.lit(0.0), lambda total, share: total + F.ln(share))

    # The looks are few by construction: at most 100 for each column of the schemas.
    readings = shifted.join(F.broadcast(column_looks(parsed)), "table_name", "left").withColumn("_ways", F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("fields"), F.col("_width")) - 1), lambda k: F.struct(k.alias("k"), reading(k).alias("fields"))))
    judged = readings.withColumn("_ways", F.transform("_ways", lambda w: F.struct(likeness(w["fields"]).alias("likeness"), w["k"], w["fields"])))
    best = judged.withColumn("_best", F.array_max("_ways"))
    clear = ~F.exists("_ways", lambda w: (w["fields"] != F.col("_best.fields")) & (w["likeness"] > F.col("_best.likeness") - F.log(F.lit(CLEAR))))
    change = F.when(too_few, F.concat(F.lit("no "), F.get("_names", F.col("_best.k")))) \
        .otherwise(F.concat(F.lit("without field "), (F.col("_best.k") + 1).cast("string")))
    tried = best.select("file_name", "line_no", "line", "table_name", F.col("fields").alias("_before"), F.col("_best.fields").alias("fields"),
                        "reason", clear.alias("_clear"), change.alias("change"))
    repaired = tried.withColumn("valid", F.col("_clear") & (F.size(line_problems()) == 0))
    return repaired.select("file_name", "line_no", "line", "table_name", F.when(F.col("valid"), F.col("fields")).otherwise(F.col("_before")).alias("fields"),
                           "valid", F.when(~F.col("valid"), F.col("reason")).alias("reason"), F.when(F.col("valid"), F.col("change")).alias("change"))
