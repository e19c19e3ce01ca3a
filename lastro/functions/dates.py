"""Date parsing and calendars.

Spark 4 runs in ANSI mode, where a bad cast raises; every parser here uses the
``try_`` forms so a malformed value becomes NULL and the row can be quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"
BR_DAY = "dd/MM/yyyy"
PERIOD = "MM/yyyy"


def parse_iso_day(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (shape or calendar) gives NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, ISO_DAY))


def parse_br_day(c: Column) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else gives NULL."""
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, BR_DAY))


def parse_iso_or_br_day(c: Column) -> Column:
    """A date written either as ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    return F.coalesce(parse_iso_day(c), parse_br_day(c))


def parse_period(c: Column) -> Column:
    """``MM/yyyy`` text to the first day of that month; junk gives NULL."""
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, PERIOD))


def quarter_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per quarter-end month from ``start`` to ``end``, each as its first day."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 3 MONTHS"))
        ).alias("period")
    )


def parse_toll_timestamp(c: Column) -> Column:
    """Timestamps written like ``Fri Jan 01 09:44:46 2021`` (English names) to their date.

    Spark's parser does not read day-of-week names, so the leading weekday is cut
    off and the rest parsed as ``MMM dd HH:mm:ss yyyy``.
    """
    rest = F.regexp_extract(c, r"^[A-Za-z]{3} (.+)$", 1)
    return F.to_date(F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss yyyy")))
