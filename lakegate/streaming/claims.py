"""Streaming ingest of landed bronze claim files into silver.

Silver must hold each distinct tidy row once per run date, also when a file
for an old run date lands late.  Instead of keeping every row ever seen in
the streaming state store, each micro-batch is tidied, de-duplicated, and
anti-joined against the silver partitions of the run dates it touches (a
pruned read), then appended.  The silver table is the state: a retried batch
finds its rows already there and adds nothing, and a restart from the
checkpoint re-reads no file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.claims import bronze_to_silver
from lakegate.plans.store import Fs
from lakegate.specs import BRONZE_COLUMNS, BRONZE_DDL


class SilverAppender:
    """foreachBatch sink appending new distinct tidy rows to a silver table partitioned by run date."""

    def __init__(self, spark: SparkSession, silver_path: str):
        self.spark = spark
        self.path = silver_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = bronze_to_silver(batch.select(*BRONZE_COLUMNS))
        if Fs(self.spark).exists(self.path):
            dates = [r["run_date"] for r in rows.select("run_date").distinct().collect()]
            existing = self.spark.read.schema(BRONZE_DDL).parquet(self.path).where(F.col("run_date").isin(dates)).select(*BRONZE_COLUMNS)
            same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(existing[c]) for c in BRONZE_COLUMNS])
            rows = rows.join(existing, same, "left_anti")
        rows.hint("rebalance", "run_date").write.mode("append").partitionBy("run_date").parquet(self.path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(BRONZE_DDL).parquet(silver_path).select(*BRONZE_COLUMNS)
