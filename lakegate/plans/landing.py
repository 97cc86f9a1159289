"""Loading a landing folder of claim files, whatever state its uploads are in.

Sources upload Parquet files to ``<folder>/source_system=<s>/run_date=<d>/``
and put a ``_SUCCESS`` marker beside them when a partition is complete.  What
is there is taken from the folder's own listing: half-finished, empty and
broken uploads are reported and left in place, and never stop the load.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators.claims import FILE_KEY, any_bad, cast_flags, typed_projection
from lakegate.plans.claims import LEDGER, ClaimsLake, append_once
from lakegate.plans.store import Fs
from lakegate.specs import BRONZE_DDL, MARKER_NAME, TEMP_SUFFIX

def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a landing folder, markers excepted, and whether its partition is marked ``complete``."""
    fs, folder = Fs(spark), folder.rstrip("/")
    systems = [(name, unquote(name.split("=", 1)[1])) for name in fs.list(folder) if name.startswith("source_system=")]
    found = fs.below(folder, [name for name, _ in systems]).where(F.col("name").rlike("^run_date=[^/]+/[^/]+$"))
    marked = F.max(F.col("file_name") == MARKER_NAME).over(Window.partitionBy("folder", "run_date"))
    return (
        found.join(spark.createDataFrame(systems, "folder string, source_system string"), "folder")
        .withColumns({
            "run_date": F.regexp_extract("name", "^run_date=([^/]+)", 1).cast("date"), "file_name": F.substring_index("name", "/", -1),
        })
        .withColumn("complete", marked)
        .where(F.col("file_name") != MARKER_NAME)
        .select("source_system", "run_date", "file_name", "size_bytes", "complete", F.concat_ws("/", "folder", "name").alias("path"))
    )


def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the folder's readable files, with the name of the file that each is in as ``source_file``.

    Files that can't be read, or whose columns have other types, give no
    rows, or only those before the damage.
    """
    rows = spark.read.schema(BRONZE_DDL).option("ignoreCorruptFiles", "true").parquet(folder)
    # The name comes as part of a URL, in which a plus sign stands for itself.
    return rows.withColumn("source_file", F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))))


def judge_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The ``status`` and ``rows_read`` of every one of the landed ``files``.

    The status is the first that fits: 'unfinished' (a temporary name),
    'waiting' (no marker yet), 'empty', 'unreadable', 'skipped' (a value fails
    its cast) or 'loaded'.  A file is readable if all the rows that its footer
    announces can be read in full.
    """
    rows, key = landed_rows(spark, folder), ["source_system", "run_date", "source_file"]
    announced = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("announced"))
    flagged = cast_flags(rows)
    # Comparing a hash makes Spark decode every column; hashes that are zero by chance don't happen.
    whole = F.xxhash64(*rows.columns) != 0
    read = flagged.groupBy(*key).agg(F.count_if(whole).alias("read"), F.count_if(any_bad(flagged)).alias("bad"))
    files = files.join(announced.join(read, key, "left").withColumnRenamed("source_file", "file_name"), list(FILE_KEY), "left")
    files = files.join(_without_rows(spark, folder, files), "path", "left")
    status = (
        F.when(F.col("file_name").endswith(TEMP_SUFFIX), "unfinished")
        .when(~F.col("complete"), "waiting")
        .when((F.col("size_bytes") == 0) | F.col("no_rows"), "empty")
        .when(F.col("announced").isNull() | (F.coalesce("read", F.lit(0)) < F.col("announced")), "unreadable")
        .when(F.col("bad") > 0, "skipped")
        .otherwise("loaded")
    )
    files = files.withColumn("status", status)
    n = F.when(F.col("status").isin("skipped", "loaded"), F.col("read")).otherwise(0)
    return files.select("source_system", "run_date", "file_name", "status", n.cast("bigint").alias("rows_read"))


def _without_rows(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Which files of some size but without rows are whole Parquet files: those begin and end with its mark."""
    none = [r["path"] for r in files.where((F.col("size_bytes") > 0) & F.col("announced").isNull()).select("path").collect()]
    if not none:
        return spark.createDataFrame([], "path string, no_rows boolean")
    content = spark.read.format("binaryFile").load([f"{folder.rstrip('/')}/{path}" for path in none])
    marked = [F.substring("content", at, 4) == F.lit(b"PAR1") for at in (1, -4)]
    return content.select(F.substring_index("path", "/", -3).alias("path"), (marked[0] & marked[1]).alias("no_rows"))


def load_folder(spark: SparkSession, lake: ClaimsLake, folder: str) -> DataFrame:
    """Append the rows of every good file to the fact table, each file once; one row per landed file.

    ``rows_loaded`` are the fact rows gained from the file.  Loading the
    folder again reports its files as 'already loaded' and adds nothing.
    """
    report = lake.path(f"landing_reports/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
    # Listed once, before any row is read, as more may land meanwhile.
    landed_files(spark, folder).write.parquet(f"{report}/landed")
    judge_files(spark, folder, spark.read.parquet(f"{report}/landed")).write.parquet(f"{report}/judged")
    judged = spark.read.parquet(f"{report}/judged")
    good = judged.where(F.col("status") == "loaded").select(*FILE_KEY).withColumnRenamed("file_name", "source_file")
    rows = landed_rows(spark, folder).join(good, good.columns, "left_semi")
    before = append_once(spark, lake, typed_projection(rows, carry=LEDGER), [r[0] for r in good.select("run_date").distinct().collect()])
    known = before.select(
        F.col("partition_date").alias("run_date"), "source_system", F.col("source_file").alias("file_name"), F.lit(True).alias("known")
    )
    again = (F.col("status") == "loaded") & F.coalesce("known", F.lit(False))
    out = judged.join(known, list(FILE_KEY), "left").select(
        "source_system", "run_date", "file_name", F.when(again, "already loaded").otherwise(F.col("status")).alias("status"), "rows_read",
        F.when((F.col("status") == "loaded") & ~again, F.col("rows_read")).otherwise(0).cast("bigint").alias("rows_loaded"),
    )
    # Written before anything else is loaded, since the outcome depends on the ledger as it was.
    out.write.parquet(f"{report}/files")
    return spark.read.parquet(f"{report}/files")
