"""Point-in-time lookups and version intervals that stay balanced under skew.

A per-key window puts every row of a key into one task; when one customer
holds a large share of the rows, that task holds it all.  Here work is split
by (key, hour).  Only a small table with one row per key and hour
is ordered per key, to carry the last version of earlier buckets forward, so
the per-key step grows with the calendar, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(c: str) -> Column:
    # Hour buckets: a key's rows of one hour share a task; the per-key carry
    # table holds at most one row per hour in which the key has rows.
    return F.date_trunc("hour", F.col(c))


def version_intervals(versions: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Number each version of a key and give it a validity interval.

    Versions of a key are ordered by ``at`` then ``order``; each is valid from
    its ``at`` until the next version's (null for the last).  Returns
    key, version (1-based), ``order`` columns, ``values``, valid_from, valid_to.
    """
    v = versions.withColumn("_b", _bucket(at))
    per_bucket = v.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(at, *order)).alias("_first")
    )
    w_key = Window.partitionBy(key).orderBy("_b")
    buckets = per_bucket.select(
        key,
        "_b",
        (F.sum("_n").over(w_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"),
        F.lead(F.col(f"_first.{at}")).over(w_key).alias("_next_from"),
    )
    w = Window.partitionBy(key, "_b").orderBy(at, *order)
    inner = v.select(
        key,
        "_b",
        *order,
        *values,
        F.col(at).alias("valid_from"),
        F.row_number().over(w).alias("_pos"),
        F.lead(at).over(w).alias("_next"),
    )
    joined = inner.join(buckets, [key, "_b"])
    return joined.select(
        key,
        (F.col("_before") + F.col("_pos")).cast("int").alias("version"),
        *order,
        *values,
        "valid_from",
        F.coalesce("_next", "_next_from").alias("valid_to"),
    )


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_at: str,
    version_at: str,
    version_order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Tag each fact row with the payload of its key's version in force at ``fact_at``.

    The version in force is the last one with ``version_at <= fact_at``
    (ties: greatest ``version_order``); facts before any version get nulls.
    Returns the fact columns plus the payload columns.
    """
    fact_cols = facts.columns
    image_t = F.struct(F.col(version_at).alias("at"), *[F.col(c) for c in version_order], *[F.col(c) for c in payload])
    vers = versions.select(key, _bucket(version_at).alias("_b"), image_t.alias("_img"))
    image_type = vers.schema["_img"].dataType

    # Last version of each (key, bucket), and for each bucket holding facts the
    # last version of any earlier bucket.
    last = vers.groupBy(key, "_b").agg(F.max("_img").alias("_img"))
    fact_buckets = facts.select(key, _bucket(fact_at).alias("_b")).distinct()
    carry_line = last.select(key, "_b", F.lit(1).alias("_k"), "_img").unionByName(
        fact_buckets.select(key, "_b", F.lit(0).alias("_k"), F.lit(None).cast(image_type).alias("_img"))
    )
    w_carry = Window.partitionBy(key).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        carry_line.withColumn("_carry", F.last("_img", ignorenulls=True).over(w_carry))
        .where(F.col("_k") == 0)
        .select(key, "_b", F.col("_carry"))
    )

    # Within a bucket: versions before facts at the same instant, then carry forward.
    f = facts.select(*fact_cols, _bucket(fact_at).alias("_b"), F.col(fact_at).alias("_at"),
                     F.lit(1).alias("_k"), F.lit(None).cast(image_type).alias("_img"))
    filler = {c: F.lit(None).cast(t) for c, t in facts.dtypes}
    g = vers.select(*[filler[c].alias(c) if c != key else F.col(key) for c in fact_cols],
                    "_b", F.col("_img.at").alias("_at"), F.lit(0).alias("_k"), "_img")
    w_in = Window.partitionBy(key, "_b").orderBy("_at", "_k", "_img").rowsBetween(Window.unboundedPreceding, 0)
    tagged = f.unionByName(g).withColumn("_in", F.last("_img", ignorenulls=True).over(w_in)).where(F.col("_k") == 1)
    out = tagged.join(carried, [key, "_b"], "left").withColumn("_v", F.coalesce("_in", "_carry"))
    return out.select(*fact_cols, *[F.col(f"_v.{c}").alias(c) for c in payload])
