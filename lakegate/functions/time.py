"""Four-hour slot arithmetic and the slot calendar.

A slot is named by its landing date and start hour (0, 4, ..., 20), the same
pair that partitions the landing zone, so slot joins are plain equi-joins on
``(run_date, run_hour)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.specs import SLOT_HOURS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_hour(ts: str | Column) -> Column:
    """Start hour of the four-hour slot holding a timestamp."""
    h = F.hour(_col(ts))
    return (h - h % SLOT_HOURS).cast("int")


def slot_start(run_date: str | Column, run_hour: str | Column) -> Column:
    """TIMESTAMP_NTZ at which a slot begins."""
    d = _col(run_date)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), _col(run_hour), F.lit(0), F.lit(0)
    )


def slot_order(run_date: str | Column, run_hour: str | Column) -> Column:
    """An integer that orders slots in time: hours since 1970-01-01 at the slot start."""
    return F.unix_date(_col(run_date)).cast("long") * 24 + _col(run_hour).cast("long")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def slot_calendar(spark: SparkSession, first_day: dt.date | str, days: int) -> DataFrame:
    """Every slot of ``days`` days from ``first_day``: (run_date, run_hour, slot_start).

    Its size follows the time span, not the data, so it is safe to join and
    to order.
    """
    first = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    per_day = 24 // SLOT_HOURS
    cal = spark.range(days * per_day).select(
        F.date_add(F.lit(first), (F.col("id") / per_day).cast("int")).alias("run_date"),
        ((F.col("id") % per_day) * SLOT_HOURS).cast("int").alias("run_hour"),
    )
    return cal.withColumn("slot_start", slot_start("run_date", "run_hour"))


def day_calendar(spark: SparkSession, first_day: dt.date | str, days: int, name: str = "run_date") -> DataFrame:
    """Every date of the span as one DATE column."""
    first = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
