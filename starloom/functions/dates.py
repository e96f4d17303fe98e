"""Date parsing for the formats the extracts carry.

Every parser is total: text that names no real day gives NULL instead of
failing the job, unless ``strict`` asks for an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text such as 6/4/2016 or 06/04/2016.
DMY_FORMAT = "d/M/yyyy"
_DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_dmy(col: Column, strict: bool = False) -> Column:
    """Day-first ``d/M/yyyy`` text to a date; other shapes and impossible days give NULL.

    With ``strict`` a non-NULL text that is not a real day raises an error.
    """
    if strict:
        return F.when(col.isNull(), F.lit(None).cast("date")).otherwise(F.to_date(col, DMY_FORMAT))
    return F.when(col.rlike(_DMY_SHAPE), F.try_to_date(col, DMY_FORMAT))


def parse_int_date(col: Column, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` number to a date.

    Only values whose decimal text has exactly eight digits and names a real
    day convert; 0, negatives, short values and days such as 20230231 give
    NULL (or raise with ``strict``, except 0 and NULL).
    """
    if strict:
        return F.when(col.isNull() | (col == 0), F.lit(None).cast("date")).otherwise(
            F.to_date(col.cast("string"), "yyyyMMdd"))
    # Eight digits means 10000000..99999999.  The day is checked with integer
    # arithmetic (no row is turned into text and parsed); each nested branch
    # runs only when the one around it holds, so make_date never sees a bad day.
    year = (col / 10000).cast("int")
    month = (col / 100).cast("int") % 100
    day = (col % 100).cast("int")
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    real_day = F.when(day <= month_days, F.make_date(year, month, day))
    return F.when(col.between(10000000, 99999999),
                  F.when(month.between(1, 12) & (day >= 1), real_day))


def parse_iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL when it is not a real day."""
    return F.when(col.rlike(_ISO_DATE_SHAPE), F.try_to_date(col, "yyyy-MM-dd"))


def parse_iso_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone, NULL when invalid."""
    ok = col.rlike(_ISO_TS_SHAPE) & F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(col, F.lit("yyyy-MM-dd HH:mm:ss")))


def null_after(col: Column, as_of: dt.date) -> Column:
    """Keep a date up to and including ``as_of``; later dates become NULL."""
    return F.when(col <= F.lit(as_of), col)
