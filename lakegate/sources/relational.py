"""Parallel extract from a relational source over JDBC.

A single JDBC query reads on one task.  Splitting the read on a numeric
column into ``partitions`` ranges lets every executor read its own range;
the bounds only spread the ranges, rows outside them are still read by the
first and last range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (as the database spells it), computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return int(row[0] or 0), int(row[1] or 0)
