"""A partitioned JDBC extract feeds bronze ingest; the database is an in-memory
Derby database inside the Spark JVM (no server, no port)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakegate.plans import claims as plan
from lakegate.sources.relational import bounds, read_partitioned
from lakegate.sources.tables import read_table
from tests.conftest import data_dir, normalise

URL = "jdbc:derby:memory:claims_source;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_extract_feeds_bronze_ingest(spark):
    source = read_table(spark, data_dir("sf0.001"), "claim_records")
    d = source.agg(F.min("run_date")).first()[0]
    rows = source.where(F.col("run_date") == d).withColumn("row_id", F.monotonically_increasing_id())
    rows.write.format("jdbc").option("url", URL).option("dbtable", "CLAIMS").options(**DRIVER).mode("overwrite").save()

    lo, hi = bounds(spark, URL, "CLAIMS", "\"row_id\"", DRIVER)
    extracted = read_partitioned(spark, URL, "CLAIMS", "row_id", lo, hi + 1, 4, DRIVER)
    assert extracted.rdd.getNumPartitions() == 4
    extracted = extracted.toDF(*[c.lower() for c in extracted.columns]).drop("row_id")

    lake = plan.ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert plan.ingest_bronze(spark, lake, extracted, d) == "succeeded"
    assert normalise(plan.bronze_partition(spark, lake, d).collect()) == normalise(rows.drop("row_id").collect())
