"""Which rows differ between two copies of a table, without joining the tables.

Row counts tell that rows were lost, not which.  Here both copies are summed up
in buckets of keys, a few numbers each; only rows of buckets whose sums differ
are then compared one by one.  Copies that are nearly equal, such as a source
and its extract or a table before and after a small merge, are read twice, but
hardly any of their rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of buckets.  The numbers of unequal ones, half a megabyte at most, are sent to all executors.
BUCKETS = 1 << 16


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")


def bucket_sums(rows: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """The number of rows and the sums of both halves of their hashes, by bucket of ``keys``.

    Spark's hashes pass over nulls, so each value is hashed with its column's
    number: otherwise a value that moves to an empty column would go unnoticed.
    """
    each = F.xxhash64(*[F.struct(F.lit(i), F.col(c).isNull(), F.col(c)) for i, c in enumerate(rows.columns)])
    hashed = rows.select(_bucket(keys, buckets), each.alias("hash"))
    return hashed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned("hash", 32)).alias("high"),
    )


def row_differences(before: DataFrame, after: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows that one copy holds more often than the other, with the surplus ``removed`` from or ``added`` to ``before``.

    Columns are matched by name; ``keys`` should tell most rows apart.  Nulls
    equal each other, and repeated rows count one by one.
    """
    after = after.select(*before.columns)
    sums = bucket_sums(before, keys, buckets).union(bucket_sums(after, keys, buckets))
    unequal = sums.groupBy(*sums.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies = 1").select("bucket").distinct()

    def suspects(df: DataFrame, sign: int) -> DataFrame:
        rows = df.select("*", _bucket(keys, buckets).alias("_bucket"), F.lit(sign).alias("_sign"))
        few = F.broadcast(unequal.withColumnRenamed("bucket", "_bucket"))
        return rows.join(few, "_bucket", "left_semi").drop("_bucket")

    surplus = suspects(before, -1).union(suspects(after, 1)).groupBy(*before.columns).agg(F.sum("_sign").alias("_surplus"))
    return surplus.where("_surplus <> 0").select(
        *before.columns,
        F.greatest(-F.col("_surplus"), F.lit(0)).alias("removed"),
        F.greatest(F.col("_surplus"), F.lit(0)).alias("added"),
    )
