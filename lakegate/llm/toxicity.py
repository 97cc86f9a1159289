"""Toxicity of documents, learnt from confirmed toxic examples and unlabelled text.

Nobody labels the clean part of a corpus, so there are no negative examples.
Text without a label is a mixture: a known share of it (the class prior) is
toxic too.  Non-negative positive-unlabelled learning takes the loss of
unlabelled text as clean, subtracts what the toxic share must have added to
it, and never lets that difference fall below zero, which would be overfitting.

The classifier is linear over distinct words and beginnings of words, so that
inflected and compound forms of an insult count together.  What it needs of
the sample is counted in tasks; only the ``FEATURES`` most telling features of
at most ``TOXIC_ROWS`` toxic and ``OTHER_ROWS`` unlabelled documents reach the
driver, at any corpus size.  Scoring reads whole texts in one pass without a
shuffle.  Neither ids nor languages or sources are features.

Defined results: null and empty texts have no features and are scored by the
bias alone; repeated rows are scored alike; no toxic example or no unlabelled
text is an error, as nothing can be learnt; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm import rolling

TOXIC_ROWS = 4000
OTHER_ROWS = 12000
FEATURES = 4096
#: Features as common among toxic examples by chance, with odds of about exp(-CHANCE), don't count;
#: long clean texts would add up many of them.
CHANCE = 7
ACCEPT = 0.7
ROUNDS = 300

#: Features are numbered by this many bits of their hashes.
_BITS = 20
#: Lengths in bytes of the beginnings of words that count as features.
_BEGINNINGS = (4, 5, 6, 7)


@dataclass
class ToxicWords:
    """Weights of the chosen features (sorted numbers), and the bias."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, part: rolling.Slice) -> np.ndarray:
        """The probability of being toxic of every text of a slice."""
        rows, columns = chosen(part, self.numbers)
        total = np.bincount(rows, self.weights[columns], len(part)) + self.bias
        return 1 / (1 + np.exp(-total.clip(-500, 500)))


def features(part: rolling.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Every text with each of its distinct features: rows and feature numbers, sorted."""
    found = rolling.words(part)
    rows = found.rows()
    keys = [rows << _BITS | (found.hashes >> np.uint64(64 - _BITS)).astype(np.int64)]
    sums = rolling.running_sums(part.data)
    for size in _BEGINNINGS:
        longer = np.flatnonzero(found.ends - found.starts > size)
        hashes = rolling.hash_between(sums, found.starts[longer], found.starts[longer] + size)
        keys.append(rows[longer] << _BITS | (hashes >> np.uint64(64 - _BITS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found >> _BITS, found & (1 << _BITS) - 1


def chosen(part: rolling.Slice, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text with its features among ``numbers``: rows and places in ``numbers``."""
    place = np.full(1 << _BITS, -1, np.int32)
    place[numbers] = np.arange(len(numbers))
    rows, found = features(part)
    found = place[found]
    return rows[found >= 0], found[found >= 0]


def fit(
    rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n_features: int, prior: float, rounds: int = ROUNDS, decay: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by gradient steps (Adam).

    Row ``rows[i]`` has feature ``columns[i]``; ``toxic`` tells confirmed
    examples from unlabelled rows, of which a share of ``prior`` is toxic.
    """
    # The share that each row has in the mean over its kind.
    share = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    values = np.zeros(n_features + 1)
    values[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        total = np.bincount(rows, values[columns], len(toxic)) + values[-1]
        as_clean = np.logaddexp(0, total) * share
        likely = 1 / (1 + np.exp(-total.clip(-500, 500)))
        # Slopes of the loss as clean: added by unlabelled rows, taken back for toxic ones.
        slope = np.where(toxic, -prior * likely, likely) * share
        if as_clean[~toxic].sum() < prior * as_clean[toxic].sum():
            slope = -slope
        else:
            slope += np.where(toxic, prior * (likely - 1), 0) * share
        change = np.append(np.bincount(columns, slope[rows], n_features) + decay * values[:-1] / toxic.sum(), slope.sum())
        mean = 0.9 * mean + 0.1 * change
        spread = 0.99 * spread + 0.01 * change**2
        values -= 0.05 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return values[:-1], float(values[-1])


def learn(sample: DataFrame, prior: float, text_col: str = "text", toxic_col: str = "toxic", rounds: int = ROUNDS) -> ToxicWords:
    """The classifier of a sample whose boolean ``toxic_col`` tells toxic examples from unlabelled rows.

    ``prior`` is the share of toxic documents in unlabelled text.
    """
    sample = sample.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(toxic_col).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not (sizes.get(True) and sizes.get(False)):
        raise ValueError("toxic examples and unlabelled texts are needed")
    counts = sample.mapInArrow(_counted, "number int, toxic long, other long").groupBy("number")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # How unlikely it is that toxic texts have a feature so often by chance: half the deviance of a Poisson count.
    expected = (F.col("other") + 1) * (sizes[True] / sizes[False])
    telling = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    counts = counts.where(F.col("toxic") > expected).select("number", telling.alias("telling")).where(F.col("telling") > CHANCE)
    best = counts.orderBy(F.desc("telling"), "number").limit(FEATURES).select("number").toArrow()
    numbers = np.sort(best.column("number").to_numpy())

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.slices(batch.column("text"), lower=True):
                rows, columns = chosen(part, numbers)
                ends = np.searchsorted(rows, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(columns, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(part.first, len(part)), lists], ["toxic", "columns"])

    rows = sample.mapInArrow(selected, "toxic boolean, columns array<int>").toArrow().combine_chunks()
    lists = rows.column("columns").combine_chunks()
    size = lists.value_lengths().to_numpy()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    weights, bias = fit(np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy(), toxic, len(numbers), prior, rounds)
    return ToxicWords(numbers, weights, bias)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a task each feature occurs."""
    counts = np.zeros((2, 1 << _BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for part in rolling.slices(batch.column("text"), lower=True):
            rows, numbers = features(part)
            of_toxic = toxic[part.first + rows]
            counts[0] += np.bincount(numbers[of_toxic], minlength=1 << _BITS)
            counts[1] += np.bincount(numbers[~of_toxic], minlength=1 << _BITS)
    numbers = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *map(pa.array, counts[:, numbers])], ["number", "toxic", "other"])


def with_score(docs: DataFrame, model: ToxicWords, text_col: str = "text") -> DataFrame:
    """One row per document: the input ``row``, and its probability of being toxic as ``score``."""

    @F.arrow_udf(T.DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for part in rolling.slices(texts, lower=True))]))

    return docs.select(F.struct("*").alias("row"), toxicity(text_col).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the third of documents that nothing is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_from_tables(spark: SparkSession, folder: str) -> ToxicWords:
    """The classifier of ``documents`` that ``labels`` confirm as toxic, and of others, without the held-out third.

    Toxic examples and unlabelled documents are chosen by the hash of their
    ids.  The class prior is the share of toxic documents among labelled ones.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(~held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0]
    if not prior:
        raise ValueError("toxic examples are needed")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = labels.where("toxic = 1").orderBy(*order).limit(TOXIC_ROWS).select("doc_id", F.lit(True).alias("toxic"))
    other = docs.select("doc_id").orderBy(*order).limit(OTHER_ROWS).select("doc_id", F.lit(False).alias("toxic"))
    # Both limits bound the ids, so they go to the texts and not the other way round.
    chosen_ids = F.broadcast(toxic.unionByName(other))
    return learn(docs.select("doc_id", "text").join(chosen_ids, "doc_id"), min(prior, 0.99))


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the ``documents`` table, and whether it was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = with_score(docs.select("doc_id", "text"), learn_from_tables(spark, folder)).select("row.doc_id", "score")
    return out.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
