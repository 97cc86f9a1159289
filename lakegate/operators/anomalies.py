"""Values out of the ordinary, judged by the same hour of earlier days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 14
LEAST_VALUES = 7
LIMIT = 5.0


def median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of its middle two; null for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = (F.try_element_at(ordered, at.cast("int")) for at in (F.floor((n + 1) / 2), F.floor(n / 2) + 1))
    return F.when(n > 0, (low + high) / 2)


def flag_anomalies(values: DataFrame, series: Sequence[str], least_spread: Column, day: str = "run_date") -> DataFrame:
    """Add ``baseline``, ``spread`` and ``flagged`` to rows with one ``value`` per series and day.

    The baseline is the median of the values of the 14 days before, and the
    spread their median distance from it, ``least_spread`` at least.  A value
    is flagged if it lies more than five spreads away.  Series with fewer than
    seven earlier values have neither.
    """
    # At most 14 rows are gathered for each one.
    before = Window.partitionBy(*series).orderBy(F.unix_date(day)).rangeBetween(-HISTORY_DAYS, -1)
    known = values.withColumn("_history", F.collect_list("value").over(before))
    known = known.withColumn("baseline", F.when(F.size("_history") >= LEAST_VALUES, median(F.col("_history"))))
    away = F.transform("_history", lambda v: F.abs(v - F.col("baseline")))
    known = known.withColumn("spread", F.when(F.col("baseline").isNotNull(), F.greatest(median(away), least_spread)))
    far = F.abs(F.col("value") - F.col("baseline")) > LIMIT * F.col("spread") + 1e-9
    return known.withColumn("flagged", F.coalesce(far, F.lit(False))).drop("_history")
