"""Removal of repeated lines, judged by overlapping windows of three lines.

Single lines repeat by chance and in lists; three in a row seldom do.  Every
window of three consecutive non-blank lines is hashed (white space at line
ends does not count), windows that occur more than once in the corpus are
found by one aggregation, and every occurrence but the first, in order of
document id and line, marks the lines it covers.  Marked stretches are merged
and cut.  A window in a third of all documents is one row per task in the
aggregation, and Spark splits the join that finds its occurrences.

Defined results: texts that are null or have fewer than three non-blank lines
stay as they are; blank lines between covered lines go with them; rows equal
in id and text are one document and are treated alike; null ids come first;
further columns pass through, whatever their names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
#: White space that does not count at the ends of a line.
BLANKS = " \t\r\f\v\u00a0"


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """The documents with later occurrences of repeated windows cut from their text.

    Returns one row per document: ``row`` (the input row), ``text`` (what is
    left), ``n_lines`` and ``n_removed``.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(id_col, text_col).alias("doc"),
        F.col(text_col).alias("text"),
    )
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(BLANKS)).alias("line")))
    lines = rows.select("id", "doc", F.filter(numbered, lambda x: x["line"] != "").alias("lines"))

    def hashed(i):
        run = [F.get("lines", i + k) for k in range(window)]
        content = [x["line"] for x in run]
        return F.struct(
            F.xxhash64(*content).alias("key"),
            F.hash(*content).alias("check"),
            run[0]["at"].alias("start"),
            (run[-1]["at"] + 1).alias("end"),
        )

    windows = lines.where(F.size("lines") >= window).select(
        "id", "doc", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - window), hashed)).alias("w")
    )
    windows = windows.select("id", "doc", "w.*")
    firsts = windows.groupBy("key", "check").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "doc", "start")).alias("first")
    )
    later = windows.join(firsts.where("n > 1"), ["key", "check"]).where(
        ~F.struct("id", "doc", "start").eqNullSafe(F.col("first"))
    )
    covered = later.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    # A function said to be deterministic is run again, by a second worker, for every later filter on its result.
    cut = _cut.asNondeterministic()(F.col("text"), F.col("covered"))
    return (
        rows.join(covered, "doc", "left")
        .withColumn("cut", F.when(F.col("covered").isNotNull(), cut))
        .select(
            "row",
            F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias("text"),
            F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
            F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        )
    )


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.IntegerType())]))
def _cut(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
    out = []
    for text, spans in zip(texts, covered, strict=True):
        if spans is None or text is None:
            out.append((text, 0))
            continue
        lines, kept, at, removed = text.split("\n"), [], 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            kept += lines[at:start]
            removed += max(0, end - max(at, start))
            at = max(at, end)
        out.append(("\n".join(kept + lines[at:]), removed))
    return pd.DataFrame(out, columns=["text", "n_removed"])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table with repeated three-line passages cut, and the counts."""
    out = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("row.doc_id", "text", "n_lines", "n_removed")
