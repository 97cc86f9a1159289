"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

1. reject documents of low quality;
2. cut repeated three-line passages, and drop documents of which nothing is left;
3. keep one document of each group of near-copies;
4. drop documents that hold a passage of a benchmark item;
5. pack what is left into training sequences.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import leaked_items, line_quality, packing, repeated_lines, similar_texts
from lakegate.session import work_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality reaches the threshold."""
    field = line_quality.learn_from_tables(spark, folder)
    return line_quality.with_score(docs, field).where(F.col("score") >= line_quality.ACCEPT).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with repeated passages cut; those that consisted of nothing else go."""
    cut = repeated_lines.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    found = similar_texts.similar_texts(spark, docs)
    spare = found.where(~F.col("first")).select("doc").distinct()
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rest = docs.select(F.struct("*").alias("row"), key.alias("doc")).join(spare, "doc", "left_anti")
    # Rows equal in id and text are one document.
    return rest.select("row.*").dropDuplicates(["doc_id", "text"])


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    found = leaked_items.item_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rest = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    return rest.join(found.select("doc").distinct(), "doc", "left_anti").select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents packed into sequences, with their token ids."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-copies", without_near_copies),
    ("decontamination", without_test_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is kept in the shared folder."""
    target = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
