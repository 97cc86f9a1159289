"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and both its
neighbours (characters by kind, word lengths, repeated words), and the chain
ties neighbouring labels together.  A document's quality is the mean of its
lines' forward-backward marginals, weighted by their lengths.

The field is fitted here, on the labels of at most ``SAMPLE_ROWS`` documents
(each line takes its document's label), chosen by the hash of their ids; that
many lines' features fit the driver at any corpus size.  Scoring reads whole
texts in one pass without a shuffle.  Neither ids nor languages or sources
are features.

Defined results: null and empty texts have one empty line and are scored like
it; rows without a usable label are only scored; repeated labels of one id
count once, the lower one; no labels, or labels of one kind only, are an
error, as nothing can be learnt; no documents give no rows.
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

SAMPLE_ROWS = 6000
ACCEPT = 0.7
ROUNDS = 400

#: Kinds of bytes that are counted in each line.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-?()", b" \t", b"!", b"|")
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
_KIND[128:] = 0  # letters beyond ASCII
_N_KINDS = len(_KINDS) + 1


@dataclass
class LineField:
    """Weights of the good label, and the scores of neighbouring labels (bad, good)."""

    weights: np.ndarray
    moves: np.ndarray


def line_features(part: rolling.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', line lengths, and each text's first line."""
    breaks = np.flatnonzero(part.data == 10) + 1
    starts = np.concatenate([breaks, part.offsets[:-1]])
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    first = np.append(np.flatnonzero(order >= len(breaks)), len(starts))
    ends = np.append(starts[1:], len(part.data))
    size = (ends - starts).astype(np.float64)

    kinds = _KIND[part.data]
    share = np.empty((len(starts), _N_KINDS))
    for k in range(_N_KINDS):
        sums = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int32)])
        share[:, k] = (sums[ends] - sums[starts]) / np.maximum(size, 1)

    found = rolling.words(part)
    of_word = np.searchsorted(starts, found.starts, "right") - 1
    n_words = np.bincount(of_word, minlength=len(starts))
    keys = np.sort(rolling.mix(found.hashes + of_word.astype(np.uint64)) >> np.uint64(24) | of_word.astype(np.uint64) << np.uint64(40))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    length = np.bincount(of_word, found.ends - found.starts, len(starts)) / np.maximum(n_words, 1)
    own = np.column_stack(
        [share, share[:, 1] > 0.3, share[:, -1] > 0.1, share[:, 6] > 0.02, np.log1p(n_words) / 5, length / 10, distinct / np.maximum(n_words, 1), n_words == 0]
    )

    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    alone = np.ones((len(own), 2))
    alone[first[:-1], 1] = 0
    return np.hstack([own, before, after, alone]), size, first


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    Returns each line's probability of being good, and for each line but the
    first of its chain the probabilities of the four label pairs it closes.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    emit = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = np.empty_like(emit), np.zeros_like(emit)
    if not len(length):
        return np.zeros(0), np.zeros((0, 2, 2))
    running = np.searchsorted(-length, -np.arange(length[0]), "left")
    ahead[start] = emit[start]
    for t in range(1, length[0]):
        at = start[: running[t]] + t
        ahead[at] = np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1]) + emit[at]
    for t in range(length[0] - 1, 0, -1):
        at = start[: running[t]] + t
        step = back[at] + emit[at]
        back[at - 1] = np.logaddexp(moves[:, 0] + step[:, :1], moves[:, 1] + step[:, 1:])
    total = np.logaddexp(*(ahead + back).T)
    good = np.exp(ahead[:, 1] + back[:, 1] - total)
    inner = np.ones(len(scores), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + moves + (emit[at] + back[at])[:, None, :] - total[at][:, None, None]
    return good, np.exp(pairs)


def fit(features: np.ndarray, labels: np.ndarray, first: np.ndarray, rounds: int = ROUNDS, decay: float = 1e-4) -> LineField:
    """Fit by gradient steps (Adam) on the likelihood of whole label sequences, per document."""
    inner = np.ones(len(labels), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    n = len(first) - 1
    values = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        good, pairs = marginals(features @ values[4:], values[:4].reshape(2, 2), first)
        slope = np.concatenate([(pairs.sum(0) - seen).ravel(), features.T @ (good - labels)]) / n + decay * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values -= 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return LineField(values[4:], values[:4].reshape(2, 2))


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", rounds: int = ROUNDS) -> LineField:
    """The field of a small labelled table; labels are 0 and 1."""
    sample = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).alias("label"))
    parts = sample.mapInArrow(_sampled, "label int, n_lines int, features binary").toArrow()
    labels, lines = (parts.column(c).to_numpy() for c in ("label", "n_lines"))
    if len(np.unique(labels)) < 2:
        raise ValueError("labels of both kinds are needed")
    features = np.frombuffer(b"".join(parts.column("features").to_pylist()), np.float32).reshape(lines.sum(), -1)
    return fit(features.astype(np.float64), np.repeat(labels, lines), np.append(0, np.cumsum(lines)), rounds)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in rolling.slices(batch.column("text")):
            features, _, first = line_features(part)
            features = features.astype(np.float32)
            rows = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            label = batch.column("label").slice(part.first, len(part)).cast(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [label, pa.array(np.diff(first), pa.int32()), pa.array(rows, pa.binary())], ["label", "n_lines", "features"]
            )


def with_score(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """One row per document: the input ``row``, and its quality from 0 to 1 as ``score``."""

    @F.arrow_udf(T.DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in rolling.slices(texts):
            features, size, first = line_features(part)
            good, _ = marginals(features @ field.weights, field.moves, first)
            weight = size + 1e-3
            scores.append(np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]))
        return pa.array(np.concatenate(scores).clip(0, 1))

    return docs.select(F.struct("*").alias("row"), quality(text_col).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the quarter of documents whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_tables(spark: SparkSession, folder: str, sample_rows: int = SAMPLE_ROWS) -> LineField:
    """The field fitted on the ``labels`` of ``documents``, without the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return learn(docs.join(labels, "doc_id"))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the ``documents`` table, and whether its label was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = with_score(docs.select("doc_id", "text"), learn_from_tables(spark, folder)).select("row.doc_id", "score")
    return out.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
