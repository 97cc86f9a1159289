"""Parquet tables in a folder, one ``<name>.parquet`` per table.

Reads are lazy and declarative: filters on the landing slice or run date and
column selections reach the Parquet scan as pushed filters and a pruned read
schema, and on a date-partitioned layout as partition filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.specs import DEFAULT_LAYOUT, MERGED_TABLES, FeedLayout


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def slice_filter(run_date: dt.date | str, run_hour: int) -> Column:
    """Predicate selecting one landing slice."""
    return (F.col("run_date") == F.lit(as_date(run_date))) & (F.col("run_hour") == F.lit(int(run_hour)))


def slice_rows(changes: DataFrame, run_date: dt.date | str, run_hour: int) -> DataFrame:
    """Landed change rows of one slice (pruned at the scan)."""
    return changes.where(slice_filter(run_date, run_hour))


@dataclass
class ChangeFeed:
    """Landed change rows and production tables, by merged-table name."""

    changes: dict[str, DataFrame] = field(default_factory=dict)
    production: dict[str, DataFrame] = field(default_factory=dict)
    production_paths: dict[str, str] = field(default_factory=dict)
    feed_status: DataFrame | None = None
    snapshots: DataFrame | None = None


def load_feed(spark: SparkSession, root: str, layout: FeedLayout = DEFAULT_LAYOUT) -> ChangeFeed:
    """Open the change feed, production tables and monitoring tables under ``root``."""
    root = root.rstrip("/")
    feed = ChangeFeed()
    for t in MERGED_TABLES:
        feed.changes[t.name] = read_table(spark, root, layout.changes[t.name])
        path = f"{root}/{layout.production[t.name]}.parquet"
        feed.production_paths[t.name] = path
        feed.production[t.name] = spark.read.parquet(path)
    feed.feed_status = read_table(spark, root, "feed_status")
    feed.snapshots = read_table(spark, root, "schema_snapshots")
    return feed
