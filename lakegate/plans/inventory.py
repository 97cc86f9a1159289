"""The inventory of a claims lake, taken from its storage.

What rows say about a lake can't show an upload that is empty, unfinished or
never marked complete; only the files can.  :func:`lake_listing` lists them in
the form of an object listing, which the audits in ``operators.guards`` take.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.guards import layer_file_audit, partition_readiness
from lakegate.plans.store import NO_VALUE, Fs
from lakegate.specs import MARKER_NAME


def lake_partitions(spark: SparkSession, root: str, dates: Sequence[dt.date]) -> list[tuple[str, str, str | None, dt.date]]:
    """The (folder, layer, source system, run date) of all partitions of some run dates that exist under a lake's root.

    Silver and gold have one partition per run date, without a source system.
    """
    fs, root = Fs(spark), root.rstrip("/")
    days = {f"run_date={d.isoformat()}": d for d in dates}
    systems = [p for p in fs.list(f"{root}/bronze") if p.startswith("system=")]
    parents = [(f"bronze/{p}", "bronze", unquote(p.removeprefix("system="))) for p in systems]
    parents += [("silver", "silver", None), ("gold", "gold", None)]
    found = fs.below(root, [parent for parent, _, _ in parents], files=False).where(F.col("name").isin(list(days)))
    of = {parent: (layer, None if system == NO_VALUE else system) for parent, layer, system in parents}
    return [(f"{parent}/{name}", *of[parent], days[name]) for parent, name, _ in found.collect()]


def lake_listing(spark: SparkSession, root: str, dates: Sequence[dt.date]) -> DataFrame:
    """One row per object of a lake's bronze, silver and gold partitions of some run dates.

    Spark's own file sources leave out empty and hidden files, so the file
    system is asked, anew whenever the rows are computed.
    """
    partitions = lake_partitions(spark, root, dates)
    found = Fs(spark).below(root.rstrip("/"), [folder for folder, *_ in partitions])
    places = spark.createDataFrame(partitions, "folder string, layer string, source_system string, run_date date")
    return found.join(places, "folder").select(
        F.concat_ws("/", "folder", "name").alias("object_key"), "layer", "source_system", "run_date",
        F.col("name").alias("file_name"), "size_bytes",
    )


def complete_dates(listing: DataFrame) -> list[dt.date]:
    """Run dates all of whose bronze partitions hold a completion marker."""
    parts = listing.where("layer = 'bronze'").groupBy("run_date", "source_system")
    marked = parts.agg(F.max(F.col("file_name") == MARKER_NAME).alias("marked"))
    days = marked.groupBy("run_date").agg(F.min("marked").alias("complete")).where("complete")
    return sorted(r["run_date"] for r in days.collect())


def audit_lake(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per bronze partition of a listing: its objects, marker and rows, and the date's silver and gold objects.

    ``empty_objects`` are data objects without a byte.  A partition is
    ``passed`` if it is marked complete, holds no empty object and its date
    has reached silver.  Source systems without a name count as one, named ''.
    """
    listing, bronze = (df.withColumn("source_system", F.coalesce("source_system", F.lit(""))) for df in (listing, bronze))
    partitions = listing.where("layer = 'bronze'").select("source_system", "run_date").distinct()
    ready = partition_readiness(listing, bronze, partitions)
    data = (F.col("layer") == "bronze") & (F.col("file_name") != MARKER_NAME)
    empty = listing.where(data & (F.col("size_bytes") == 0)).groupBy("source_system", "run_date")
    empty = empty.agg(F.count(F.lit(1)).alias("n"))
    layers = layer_file_audit(listing, by=["run_date"]).select("run_date", "silver_objects", "gold_objects")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return (
        ready.join(empty, ["source_system", "run_date"], "left")
        .join(layers, "run_date")
        .select(
            "source_system", "run_date", "objects", "data_objects", n.alias("empty_objects"), "has_marker", "bronze_rows",
            "silver_objects", "gold_objects", (F.col("has_marker") & (n == 0) & (F.col("silver_objects") > 0)).alias("passed"),
        )
    )
