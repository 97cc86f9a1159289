"""Groups of records: whole groups inside tasks, large groups in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import work_folder


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 8 << 20) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes of rows sorted by ``key``, none of which splits a key's rows."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if held_bytes > size:
            keys = batch.column(key).to_numpy()
            change = np.flatnonzero(keys != held[-1].column(key)[-1].as_py())
            if len(change):
                yield pa.Table.from_batches([*held, batch.slice(0, change[0])]).combine_chunks()
                held, held_bytes, batch = [], 0, batch.slice(change[0])
        held.append(batch)
        held_bytes += batch.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def in_blocks(rows: DataFrame, keys: list[str], member: str, n: Column, block_rows: int) -> DataFrame:
    """Every two members of a group meet in one ``meet`` value, of at most about 2 x ``block_rows`` rows.

    A group of ``n`` rows is dealt into blocks by the hash of ``member``, and
    each block meets each other one, and itself, in a task of its own.  Adds
    the columns ``meet``, ``block`` and ``across`` (two different blocks meet:
    only pairs from both count).  Groups of one block keep one copy of each row.
    """
    blocks = F.ceil(n / F.lit(block_rows)).cast("int")
    own = rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    own = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return own.withColumns({"meet": F.xxhash64(*keys, low, high), "across": low < high}).drop("other")


def pairs_in_runs(keys: np.ndarray, block: np.ndarray, across: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows with equal ``keys`` (which are sorted), some ten thousand at a time."""
    ends = np.searchsorted(keys, keys, "right")
    index = np.arange(len(keys))
    step, held_a, held_b, held = 1, [], [], 0
    rows = index[ends - index > 1]
    while len(rows):
        a, b = rows, rows + step
        use = ~across[a] | (block[a] != block[b])
        held_a.append(a[use])
        held_b.append(b[use])
        held += len(a)
        if held > 40_000:
            yield np.concatenate(held_a), np.concatenate(held_b)
            held_a, held_b, held = [], [], 0
        step += 1
        rows = rows[rows + step < ends[rows]]
    if held:
        yield np.concatenate(held_a), np.concatenate(held_b)


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each of ``n`` records by the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def links_between(
    left: np.ndarray, right: np.ndarray, near: Callable[[np.ndarray], np.ndarray], copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the links between two lists of rows, or within one list given twice, a strip of rows at a time.

    ``near`` tells for some rows of ``left`` which rows of ``right`` they link
    to.  Returns, for every row that ``copies`` has a number for, how many
    copies it links to, and the smallest row that links lead to.  Only one
    strip's pairs are in memory, of about a million cells.
    """
    links, label = np.zeros(len(copies), np.int64), np.arange(len(copies))
    step = max(16, (1 << 20) // max(1, len(right)))
    for at in range(0, len(left), step):
        rows = left[at : at + step]
        hit = near(rows)
        if left is right:
            hit[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
        else:
            links[right] += copies[rows] @ hit
        links[rows] += hit @ copies[right]
        a, b = np.nonzero(hit)
        label = local_labels(len(label), label[rows[a]], label[right[b]])[label]
    return links, label


def sides(block: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a meeting of blocks whose pairs count there: one block with the other, or all with all."""
    rows = np.arange(len(block))
    return (rows[block == block.min()], rows[block != block.min()]) if across else (rows, rows)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every linked node: one row (node, component) with the smallest node reachable.

    ``links`` has two columns, ``a`` and ``b``, of one orderable type.  Nodes
    without links are absent.  Rounds of hooking each node's larger and
    smaller neighbours to the smallest one end after about log(n) rounds, for
    chains too.  Only per-node minima and joins are used, so a node with very
    many links is split by Spark like any skewed key.  Each round is written
    to the shared folder, which cuts the lineage.
    """
    folder = work_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def summary(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    def hooked(pairs: DataFrame) -> DataFrame:
        """Every ``b`` and the group's ``a`` point to the smallest of them; ``a`` comes first."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return pairs.join(least, "a")

    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "0"
    )
    before, turn = summary(edges), 0
    while before[0]:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hooked(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        small = hooked(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = written(small.where("a <> b").distinct(), str(turn))
        now = summary(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
