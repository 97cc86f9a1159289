"""Exact removal of repeated byte strings, by a radix sort of suffixes to a fixed depth.

``strip_repeats`` removes every byte covered by a string of ``LENGTH`` bytes
that also starts somewhere else in the corpus.  A suffix array would order
all suffixes to their ends; for this only their first ``LENGTH`` bytes
matter, and only groups of equal ones.  So suffixes are ordered digit by digit,
a digit being the hash of ``DIGIT`` bytes, and leave as soon as they are alone
in their group:

1. *Distribution.*  A suffix goes to the group of the ``DIGIT``-byte string with
   the smallest hash among those inside its first ``LENGTH`` bytes.  Equal strings
   have equal ones at equal places, and about 80 neighbouring suffixes share
   one, so this pass shuffles one short row per stretch of suffixes.  Stretches
   whose string occurs once in the corpus are done: nothing there repeats.
2. *Digits from the first on.*  The bytes of the surviving stretches are sent to
   their group, where passes over the digits of the first ``LENGTH`` bytes, the
   most significant first, split it further.  What is still together after the
   last one is exactly a repeated window.
   Groups above ``GROUP_ROWS`` stretches, such as those of a passage in a
   third of all documents, are instead counted one row per suffix, by one hash of
   all its digits, which Spark combines before the shuffle and splits over tasks.

Whole copies of a document are found by counting document hashes; one of
each class takes part in the passes, and all of them are removed.

Defined results: a null text is an empty text; texts shorter than ``LENGTH``
bytes lose nothing; repeated rows are copies of each other, also with equal
ids; null ids are kept as they are; other columns are ignored, whatever their
names; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import rolling
from lakegate.llm.groups import whole_groups
from lakegate.session import work_folder

LENGTH = 200
DIGIT = 40
GROUP_ROWS = 50_000


def strip_repeats(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    digit: int = DIGIT,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the removed ``spans`` of bytes, and the ``kept`` bytes."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("doc"), "id", "text")

    folder = work_folder(spark, "repeated-windows")
    texts.select("doc", "text").mapInArrow(
        _first_digits(length, digit), "digit long, doc long, at long"
    ).write.parquet(f"{folder}/digits")
    stretches = spark.read.parquet(f"{folder}/digits")

    classes = texts.groupBy(F.xxhash64("text").alias("same"), F.octet_length("text").alias("size")).agg(
        F.count("*").alias("copies"), F.min("doc").alias("first")
    )
    copied = classes.where((F.col("copies") > 1) & (F.col("size") >= length))
    members = texts.select("doc", F.xxhash64("text").alias("same"), F.octet_length("text").alias("size"))
    members = members.join(copied, ["same", "size"]).distinct()
    spare = members.where("doc <> first").select("doc")

    shared = stretches.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1")
    live = stretches.join(shared, "digit").join(spare, "doc", "left_anti")

    def texts_of(part: DataFrame) -> DataFrame:
        per_doc = part.groupBy("doc").agg(F.collect_list(F.struct("digit", "at")).alias("stretches"))
        return texts.join(per_doc, "doc").select("doc", "id", "text", "stretches")

    grouped = (
        texts_of(live.where(F.col("n") <= group_rows))
        .mapInArrow(_stretch_bytes(length), "digit long, doc long, start long, bytes binary")
        .repartition("digit")
        .sortWithinPartitions("digit")
        .mapInArrow(_equal_in_groups(length, digit), "doc long, start long, end long")
    )
    suffixes = texts_of(live.where(F.col("n") > group_rows)).mapInArrow(
        _suffix_rows(length), "suffix long, digit long, doc long, start long"
    )
    repeated = suffixes.groupBy("suffix", "digit").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    single = suffixes.join(repeated, ["suffix", "digit"], "left_semi").select(
        "doc", "start", (F.col("start") + length).alias("end")
    )
    whole = members.select("doc", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))

    spans = grouped.unionByName(single).unionByName(whole)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.join(spans, "doc", "left")
        .select("doc", "id", "text", "spans")
        .mapInArrow(_cut, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )


def digest(removed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Sizes and the SHA-256 of what ``strip_repeats`` kept, one row per document."""
    cut = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return removed.select(
        id_col,
        "n_bytes",
        cut.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table, without its repeated 200-byte strings."""
    return digest(strip_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet")))


def _first_digits(length: int, digit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for part in rolling.slices(batch.column("text")):
                hashes = rolling.window_hashes(rolling.running_sums(part.data), digit)
                chosen = rolling.minimizers(hashes, length - digit + 1)
                if not len(chosen):
                    continue
                row = np.repeat(np.arange(len(part)), np.diff(part.offsets))[: len(chosen)]
                starts = np.flatnonzero(part.offsets[row + 1] - np.arange(len(chosen)) >= length)
                if not len(starts):
                    continue
                # Stretches: runs of neighbouring suffixes of one text with one digit.
                new = np.ones(len(starts), bool)
                new[1:] = (np.diff(chosen[starts]) != 0) | (np.diff(starts) != 1) | (np.diff(row[starts]) != 0)
                head = np.flatnonzero(new)
                count = np.diff(np.append(head, len(starts)))
                first = starts[head]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[chosen[first]].view(np.int64)),
                        pa.array(docs[part.first + row[first]]),
                        pa.array((first - part.offsets[row[first]]) * 1024 + count),
                    ],
                    ["digit", "doc", "at"],
                )

    if length - digit + 1 >= 1024:
        raise ValueError("a stretch must stay below 1024 suffixes")
    return run


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """(document, its bytes, digits, starts, counts) for each row of a batch."""
    docs = batch.column("doc").to_numpy()
    column = batch.column("stretches")
    ends = np.asarray(column.offsets)
    items = column.values
    digits, at = items.field("digit").to_numpy(), items.field("at").to_numpy()
    for i, text in enumerate(batch.column("text")):
        own = slice(ends[i], ends[i + 1])
        yield docs[i], text.as_py().encode(), digits[own], at[own] >> 10, at[own] & 1023


def _stretch_bytes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            size = 0
            for doc, data, digits, starts, counts in _stretches(batch):
                cut = [data[s : s + n + length - 1] for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                for column, values in zip(out, (digits, np.full(len(cut), doc), starts, cut), strict=True):
                    column.append(values)
                size += sum(map(len, cut))
                if size > 8 * rolling.SLICE:
                    yield _stretch_batch(out)
                    out, size = [[], [], [], []], 0
            if out[0]:
                yield _stretch_batch(out)

    return run


def _stretch_batch(out: list[list]) -> pa.RecordBatch:
    numbers = [pa.array(np.concatenate(x)) for x in out[:3]]
    return pa.RecordBatch.from_arrays(
        [*numbers, pa.array([x for cut in out[3] for x in cut], pa.binary())], ["digit", "doc", "start", "bytes"]
    )


def radix_groups(digits: np.ndarray, at: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Which suffixes equal another one in all digits; the suffix at ``at[i]`` has the digits ``digits[at[i] + offsets]``.

    Each pass orders the suffixes of every group by their next digit and
    drops those that are alone then, so the last groups are the equal suffixes.
    """
    live, group = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for offset in offsets:
        # One number for group and digit, so a pass is one sort.
        key = rolling.mix(rolling.mix(group) + digits[at[live] + offset])
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        shared = ~(new[:-1] & new[1:])
        live, group = live[order[shared]], np.cumsum(new[:-1], dtype=np.uint64)[shared]
    return np.sort(live)


def _equal_in_groups(length: int, digit: int):
    """Order the suffixes of each first digit's group, all of them in one task, and return the repeated ones as runs."""
    offsets = [*range(0, length - digit, digit), length - digit]

    def repeats(table: pa.Table) -> pa.RecordBatch:
        texts = table.column("bytes").combine_chunks().cast(pa.large_binary())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, ends = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]
        digits = np.zeros(len(data), np.uint64)
        for low in range(0, len(data), rolling.SLICE):
            hashes = rolling.window_hashes(rolling.running_sums(data[low : low + rolling.SLICE + digit - 1]), digit)
            digits[low : low + len(hashes)] = hashes
        counts = np.diff(ends) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        at = radix_groups(digits, ends[owner] + place, offsets)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(owner[at]) != 0)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(at)) - 1 if len(head) else head
        start = table.column("start").to_numpy()
        doc = table.column("doc").to_numpy()
        first = at[head]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc[owner[first]]),
                pa.array(start[owner[first]] + place[first]),
                pa.array(start[owner[first]] + place[at[last]] + length),
            ],
            ["doc", "start", "end"],
        )

    return lambda batches: map(repeats, whole_groups(batches, "digit"))


def _suffix_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, data, digits, starts, counts in _stretches(batch):
                for digit, start, count in zip(digits, starts, counts, strict=True):
                    piece = np.frombuffer(data, np.uint8)[start : start + count + length - 1]
                    hashes = rolling.window_hashes(rolling.running_sums(piece), length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(hashes.view(np.int64)),
                            pa.array(np.full(count, digit)),
                            pa.array(np.full(count, doc)),
                            pa.array(start + np.arange(count)),
                        ],
                        ["suffix", "digit", "doc", "start"],
                    )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, merged, sizes = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data = text.as_py().encode()
            runs: list[dict] = []
            for s in sorted(spans or (), key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                else:
                    runs.append(s)
            edges = [0, *(x for s in runs for x in (s["start"], s["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            merged.append(runs)
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(merged, span), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"],
        )
