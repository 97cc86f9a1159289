"""Near-copies among embeddings, by cosine, with randomised-rotation binary codes.

A unit vector is turned by a random rotation and replaced by the signs of its
coordinates.  With one stored factor, the product of that code and the
vector itself, the code gives an unbiased estimate of the inner product with
any other vector, and a bound on its error:

* Signs of several rotations, ``TABLE_BITS`` at a time, key ``TABLES`` tables.
  Vectors of one label that share a key are compared by estimate, and only
  pairs whose upper confidence bound reaches the threshold are recomputed from
  the vectors.  Two vectors just at cosine 0.98 share a key with a probability
  above 0.9999.
* Vectors connected that way are brought together once, and all their links
  are counted with inner products in double precision.  Pairs are never written out.

Equal vectors of one label form one class and are compared as one.

Defined results: vectors that are null, empty, zero or hold a null or
non-finite component, and vectors without a label, link with nothing; vectors
of different lengths do not link; rows with equal ids count one by one; no
vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.groups import components, in_blocks, links_between, local_labels, pairs_in_runs, sides, whole_groups
from lakegate.session import work_folder

THRESHOLD = 0.98
TABLES = 30
TABLE_BITS = 20
#: Half-width of the confidence interval, in standard errors of the estimate.
CONFIDENCE = 4.0
BLOCK_ROWS = 2000


@lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Enough random rotations of ``size`` coordinates for the bits of all tables."""
    rng = np.random.default_rng(size)
    count = -(-TABLES * TABLE_BITS // size)
    return np.stack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as rotated vectors, sign codes, and each code's product with its vector."""
    turned = units @ rotations(units.shape[1])[0]
    codes = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(units.shape[1])
    return turned, codes, (codes * turned).sum(1)


def estimate(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded vectors with others, row by row: unbiased estimates and their error bounds."""
    spread = np.sqrt(np.maximum(0, 1 - factors**2)) / factors / np.sqrt(max(1, codes.shape[1] - 1))
    return (codes * turned).sum(1) / factors, CONFIDENCE * spread


def similar_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` to other vectors, ``component_id`` and ``kept``."""
    folder = work_folder(spark, "similar-vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("label", "vector")))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = written(
        classes.mapInArrow(_keys, "class long, copies long, keys array<long>, vector binary").join(
            classes.select("class", F.xxhash64("label", F.size("vector")).alias("kind")), "class"
        ),
        "classes",
    )

    keyed = classes.select("class", F.posexplode("keys").alias("table", "key"), "kind")
    keyed = keyed.select("class", F.xxhash64("kind", "table", "key").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = in_blocks(keyed.join(shared, "key"), ["key"], "class", F.col("n"), block_rows)
    met = met.join(classes.select("class", "vector"), "class").select("meet", "block", "across", "class", "vector")
    candidates = met.repartition("meet").sortWithinPartitions("meet").mapInArrow(_near(threshold), "a long, b long")
    clusters = written(components(spark, candidates), "clusters")

    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "class").join(classes, "class")
    together = in_blocks(members, ["component"], "class", F.col("n"), block_rows)
    together = together.select("meet", "block", "across", "class", "copies", "vector")
    counted = written(
        together.repartition("meet")
        .sortWithinPartitions("meet")
        .mapInArrow(_counted(threshold), "class long, links long, partner long"),
        "links",
    )
    groups = components(spark, counted.select(F.col("class").alias("a"), F.col("partner").alias("b")))

    links = counted.groupBy("class").agg(F.sum("links").alias("links"))
    found = (
        rows.select("id", "class")
        .join(classes.select("class", "copies"), "class", "left")
        .join(links, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    least = found.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    found = found.join(least, "component", "left")
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return found.select(
        F.col("id").alias(id_col),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of the ``embeddings`` table with its links at cosine 0.98 or more."""
    return similar_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("vector")
        sizes = np.diff(np.asarray(column.offsets))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            rows = batch.take(pa.array(own))
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
            signs = np.hstack([_units(vectors) @ r >= 0 for r in rotations(size)])[:, : TABLES * TABLE_BITS]
            keys = signs.reshape(len(own), TABLES, TABLE_BITS) @ (1 << np.arange(TABLE_BITS))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("class"),
                    rows.column("copies"),
                    pa.array(list(keys), pa.list_(pa.int64())),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                ],
                ["class", "copies", "keys", "vector"],
            )


def _near(threshold: float):
    """Links inside the tables' groups: estimates first, then exact products where the bounds leave a doubt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meet", 4 << 20):
            raw = rows.column("vector").to_pylist()
            sizes = np.array([len(v) for v in raw])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = _units(np.frombuffer(b"".join(raw[i] for i in own.tolist())).reshape(len(own), -1))
                turned, codes, factors = encode(units)
                keys, block, across, ids = (rows.column(c).to_numpy()[own] for c in ("meet", "block", "across", "class"))
                _, group = np.unique(keys, return_inverse=True)
                found = []
                for a, b in pairs_in_runs(group, block, across):
                    about, error = estimate(codes[a], factors[a], turned[b])
                    doubt = about + error >= threshold
                    a, b = a[doubt], b[doubt]
                    near = (units[a] * units[b]).sum(1) >= threshold
                    found.append((a[near], b[near]))
                if found:
                    label = local_labels(len(own), *(np.concatenate(x) for x in zip(*found, strict=True)))
                    linked = np.flatnonzero(label != np.arange(len(label)))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])

    return run


def _counted(threshold: float):
    """The links of every vector of a cluster, and the smallest member that it reaches there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meet"):
            keys, block, across, ids, copies = (
                rows.column(c).to_numpy() for c in ("meet", "block", "across", "class", "copies")
            )
            raw = rows.column("vector").to_pylist()
            links, partner = np.zeros(len(ids), np.int64), ids.copy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                units = _units(np.frombuffer(b"".join(raw[a:b])).reshape(b - a, -1))
                left, right = sides(block[a:b], across[a])
                other = units[right].T

                def near(rows: np.ndarray, units: np.ndarray = units, other: np.ndarray = other) -> np.ndarray:
                    return units[rows] @ other >= threshold

                links[a:b], label = links_between(left, right, near, copies[a:b])
                partner[a:b] = ids[a:b][label]
            hit = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(links[hit]), pa.array(partner[hit])], ["class", "links", "partner"]
            )

    return run
