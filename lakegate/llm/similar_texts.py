"""Near-copies of documents: word shingles with Jaccard similarity, found by a MinHash LSH forest.

Texts are sets of five-word shingles.  The join runs in these steps:

1. *Signatures.*  ``TREES`` labels of ``DEPTH`` minimum hashes each.
   Texts with equal word sequences form one class and go on as one row, so
   copies are never paired.
2. *Forest.*  The labels of each tree are kept in order, so the texts below a
   node of its prefix trie lie next to each other.  Texts meet where whole
   labels match; there, texts whose signatures are plainly too different part
   again.  From the weakest link that each text found follows the share of such
   links that prefixes of this length find.  While it is below ``recall``, all
   matched prefixes are shortened by one hash and texts meet again, which finds
   the earlier links and more.
3. *Exact verification.*  Texts connected by candidates are brought together
   with their whole shingle sets, and the Jaccard similarity of every two of
   them is computed exactly.  Links are counted where they are found and never
   written out as pairs; per text only its count and its smallest partner leave the task.

Nodes and clusters above ``BLOCK_ROWS`` texts, or fewer long ones, are dealt
into blocks that meet pairwise in separate tasks.

Defined results: a text of one to four words has one shingle, its whole word
sequence; texts without words, nulls included, are similar to nothing; rows
with equal texts are linked, also when their ids are equal or null; the
component of documents that all lack an id is null; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import rolling
from lakegate.llm.groups import components, in_blocks, links_between, local_labels, pairs_in_runs, sides, whole_groups
from lakegate.session import work_folder

SHINGLE = 5
THRESHOLD = 0.8
TREES = 16
DEPTH = 5
RECALL = 0.9995
BLOCK_ROWS = 2000
#: Blocks of long texts hold fewer of them: their shingle sets take about so many bytes.
BLOCK_BYTES = 8 << 20

_rng = np.random.default_rng(5)
_SCALE = _rng.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def share_met(similarity: Column | float, depth: int) -> Column | float:
    """The probability that two texts of a similarity share a prefix of ``depth`` hashes in some tree."""
    return 1 - (1 - similarity**depth) ** TREES


def similar_texts(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per document: its id, ``doc`` (hash of id and text), ``n_links``, ``component_id`` and ``first``.

    ``n_links`` counts the other documents at or above the threshold;
    ``component_id`` is the smallest id reachable by links; ``first`` marks
    one document of each component (repeated rows of it alike).
    """
    folder = work_folder(spark, "similar-texts")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("doc"), "id", "text")
    kind = docs.schema[id_col].dataType.simpleString()
    signed = written(
        texts.mapInArrow(_signatures, f"doc long, id {kind}, class long, n int, signature binary"), "signatures"
    )
    worded = signed.where("n > 0")
    classes = worded.groupBy("class").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), F.first("n").alias("words"))

    labelled = worded.select("class", "signature").dropDuplicates(["class"])
    trees = written(labelled.select("class", _labels()).orderBy("tree", "label", "class"), "forest")
    for depth in range(DEPTH, 0, -1):
        nodes = trees.select("class", F.xxhash64("tree", F.substring("label", 1, 4 * depth)).alias("node"))
        met = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        under = in_blocks(nodes.join(met, "node").join(labelled, "class"), ["node"], "class", F.col("n"), block_rows)
        near = under.select("meet", "block", "across", "class", "signature")
        near = near.repartition("meet").sortWithinPartitions("meet").mapInArrow(_alike(threshold), "a long, b long, weakest double")
        candidates = written(near, f"candidates-{depth}")
        if recall_reached(candidates, depth, threshold) >= recall:
            break
    clusters = written(components(spark, candidates.select("a", "b")), "clusters")

    members = clusters.join(classes, clusters["node"] == classes["class"])
    rows_of_long_texts = F.sum("words") * (8 * block_rows / BLOCK_BYTES)
    sizes = members.groupBy("component").agg(F.greatest(F.count("*"), rows_of_long_texts).alias("n"))
    members = members.join(sizes, "component")
    members = members.select("doc", "component", "class", "copies", "n")
    sets = texts.join(members, "doc").select("text", "component", "class", "copies", "n")
    sets = sets.mapInArrow(
        _shingle_sets, "component long, class long, copies long, n double, shingles binary"
    )
    together = in_blocks(sets, ["component"], "class", F.col("n"), block_rows)
    counted = together.repartition("meet").sortWithinPartitions("meet").mapInArrow(
        _verified(threshold), "class long, links long, partner long"
    )
    counted = written(counted, "links")
    groups = components(spark, counted.select(F.col("class").alias("a"), F.col("partner").alias("b")))

    links = counted.groupBy("class").agg(F.sum("links").alias("links"))
    found = (
        signed.select("doc", "id", "class", "n")
        .join(classes.select("class", "copies"), "class", "left")
        .join(links, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
    )
    # Texts without words are alone: each row is a component of its own.
    found = found.withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "class")))
    least = found.where("n > 0").groupBy("component").agg(
        F.min("id").alias("least"), F.min(F.struct(F.col("id").isNull(), "id", "doc")).alias("head")
    )
    found = found.join(least, "component", "left")
    return found.select(
        F.col("id").alias(id_col),
        "doc",
        F.when(F.col("n") > 0, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("head.doc") == F.col("doc")).otherwise(True).alias("first"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table with its class of near-copies and its number of links."""
    found = similar_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "component_id", "n_links", F.col("first").alias("kept"))


def recall_reached(candidates: DataFrame, depth: int, threshold: float) -> float:
    """The share of links that prefixes of ``depth`` hashes find, by the weakest link of each text.

    One link just at the threshold counts as well, so few links prove little.
    """
    weakest = candidates.groupBy("a").agg(F.greatest(F.min("weakest"), F.lit(threshold)).alias("similarity"))
    total, n = weakest.agg(F.sum(share_met(F.col("similarity"), depth)), F.count("*")).first()
    return ((total or 0) + share_met(threshold, depth)) / (n + 1)


def _labels() -> Column:
    """The signature as one label per tree."""
    width = 4 * DEPTH
    return F.posexplode(F.array(*(F.substring("signature", t * width + 1, width) for t in range(TREES)))).alias("tree", "label")


def _sets(part: rolling.Slice) -> tuple[rolling.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice, its shingle hashes by text, each text's first shingle, and a hash of each text's words.

    A text of one to four words has its whole sequence as its one shingle.
    """
    found = rolling.words(part)
    counts = np.diff(found.offsets)
    order = np.arange(len(found.hashes)) - np.repeat(found.offsets[:-1], counts)
    sums = np.zeros(len(order) + 1, np.uint64)
    np.cumsum(rolling.mix(found.hashes + rolling.mix(order.astype(np.uint64))), out=sums[1:])
    whole = rolling.mix(sums[found.offsets[1:]] - sums[found.offsets[:-1]] + counts.astype(np.uint64))
    hashes, first = rolling.shingles(found, SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        at = np.searchsorted(first, found.offsets[short])
        hashes, first = np.insert(hashes, at, whole[short]), np.insert(first, at, found.offsets[short])
    return found, hashes, np.searchsorted(first, found.offsets), whole


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in rolling.slices(batch.column("text"), lower=True):
            found, hashes, offsets, whole = _sets(part)
            used = np.flatnonzero(np.diff(offsets))
            out = np.zeros((len(part), TREES * DEPTH), np.uint32)
            if len(used):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                low = hashes.astype(np.uint32)
                for k in range(TREES * DEPTH):
                    out[used, k] = np.minimum.reduceat((short * _SCALE[k] + _SHIFT[k]) ^ low, offsets[used])
            rows = batch.slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc"),
                    rows.column("id"),
                    pa.array(whole.view(np.int64)),
                    pa.array(np.diff(found.offsets), pa.int32()),
                    pa.array([x.tobytes() for x in out], pa.binary()),
                ],
                ["doc", "id", "class", "n", "signature"],
            )


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _alike(threshold: float):
    """Connect texts of a trie node whose signatures agree as texts at the threshold do, with a wide margin."""
    margin = 5 * np.sqrt(threshold * (1 - threshold) / (TREES * DEPTH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meet", 4 << 20):
            keys, block, across = (rows.column(c).to_numpy() for c in ("meet", "block", "across"))
            signature = _matrix(rows.column("signature"), np.uint32)
            _, group = np.unique(keys, return_inverse=True)
            label, weakest = np.arange(len(keys)), np.ones(len(keys))
            for a, b in pairs_in_runs(group, block, across):
                agreed = (signature[a] == signature[b]).mean(1)
                same = agreed >= threshold - margin
                a, b, agreed = a[same], b[same], agreed[same]
                label = local_labels(len(keys), label[a], label[b])[label]
                for side in (a, b):
                    np.minimum.at(weakest, side, agreed)
            linked = np.flatnonzero(label != np.arange(len(label)))
            ids = rows.column("class").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(weakest[linked])], ["a", "b", "weakest"]
            )

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in rolling.slices(batch.column("text"), lower=True):
            _, hashes, offsets, _ = _sets(part)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            rows = batch.slice(part.first, len(part)).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sets, pa.binary())], [*rows.schema.names, "shingles"])


def overlaps(shingles: np.ndarray, offsets: np.ndarray, right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that counts the shingles that some sets share with each of the sets ``right``.

    Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``.
    """
    n = len(offsets) - 1
    _, column = np.unique(shingles, return_inverse=True)
    column = column.astype(np.int32)
    row = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    counts = np.bincount(column)
    # Shingles of all sets add the same to every pair; those of one set add to none.
    everywhere = int((counts == n).sum())
    use = (counts[column] > 1) & (counts[column] < n)
    row, column = row[use], column[use]
    first = np.searchsorted(row, np.arange(n + 1))
    place = np.full(n, -1, np.int32)
    place[right] = np.arange(len(right))
    of_right = np.flatnonzero(place[row] >= 0)
    of_right = of_right[np.argsort(column[of_right], kind="stable")]
    right_row, right_column = place[row[of_right]], column[of_right]

    def shared(rows: np.ndarray) -> np.ndarray:
        own = np.concatenate([np.arange(first[r], first[r + 1]) for r in rows])
        own_row = np.repeat(np.arange(len(rows)), first[rows + 1] - first[rows])
        columns, own_column = np.unique(column[own], return_inverse=True)
        total = np.full((len(rows), len(right)), everywhere, np.float32)
        step = max(64, (16 << 20) // (4 * (len(right) + len(rows))))
        for low in range(0, len(columns), step):
            part = columns[low : low + step]
            mine, other = np.zeros((len(rows), len(part)), np.float32), np.zeros((len(part), len(right)), np.float32)
            use = (own_column >= low) & (own_column < low + step)
            mine[own_row[use], own_column[use] - low] = 1
            a, b = np.searchsorted(right_column, [part[0], part[-1] + 1])
            at = np.searchsorted(part, right_column[a:b])
            use = part[at] == right_column[a:b]
            other[at[use], right_row[a:b][use]] = 1
            total += mine @ other
        return total

    return shared


def linked_sets(
    shingles: np.ndarray, offsets: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links by exact Jaccard similarity between the sets ``left`` and ``right``: their numbers, and smallest members."""
    shared, size = overlaps(shingles, offsets, right), np.diff(offsets).astype(np.float32)

    def near(rows: np.ndarray) -> np.ndarray:
        both = shared(rows)
        return both >= threshold * (size[rows, None] + size[right] - both) - 1e-4

    return links_between(left, right, near, copies)


def _verified(threshold: float):
    """Count the links of every text of a cluster by exact Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meet"):
            keys, block, across, ids, copies = (
                rows.column(c).to_numpy() for c in ("meet", "block", "across", "class", "copies")
            )
            column = rows.column("shingles")
            links, partner = np.zeros(len(ids), np.int64), ids.copy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for start, end in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                own = np.arange(start, end)
                # Equal rows bring their class more than once; the first counts.
                own = own[np.unique(ids[own], return_index=True)[1]]
                if len(own) < 2:
                    continue
                sets = column.take(pa.array(own)).to_pylist()
                offsets = np.append(0, np.cumsum([len(s) // 8 for s in sets]))
                shingles = np.frombuffer(b"".join(sets), np.uint64)
                del sets
                links[own], label = linked_sets(shingles, offsets, copies[own], *sides(block[own], across[start]), threshold)
                partner[own] = ids[own[label]]
            hit = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(links[hit]), pa.array(partner[hit])], ["class", "links", "partner"]
            )

    return run
