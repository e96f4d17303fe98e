"""The comma-separated source connector.

Extracts arrive as one file per table with a header row.  They are read by
position into declared types, never inferred.  Quotes are honoured (a field
holding a comma is double-quoted, a doubled quote is a literal quote) and the
first malformed row fails the load.  Outer spaces are data here, so the
reader keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Reader and writer options shared by every extract: quoting, kept spaces, date forms.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_source_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a delimited extract with ``schema``, skipping the header, failing on a bad row.

    Malformed rows surface when the columns are read (for example by the
    write of a load), not when the DataFrame is defined.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("sep", sep)
            .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as comma-separated files with a header, in the extracts' text forms."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep)
     .option("quoteAll", "false").csv(path))
