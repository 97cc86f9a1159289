"""Packing of tokenized examples into training sequences under several limits at once.

A sequence has a limit on tokens, on segments (pieces of examples) and on
tokens that bear loss.  Each is one dimension of a vector bin packing: of the
waiting examples that fit, the one with the largest dot product of its needs
and the sequence's free room, both as shares of the limits, is placed next,
so that scarce room goes to examples that need little of it.  When none fits,
an example is cut to fill the gap.

Tasks pack their own documents as they stream through, with about ``WAITING``
examples in memory, or more short ones until they fill ``SEQUENCES``
sequences; nothing is shuffled.  What is left at a
task's end goes to sequences of a power of two tokens, which need no padding.

Defined results: a null text is an empty text and consists of its end token;
rows with equal or null ids are packed one by one; no documents give no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakegate.llm.word_tokens import token_ids

END_TOKEN = 2
WAITING = 256
SEQUENCES = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


@dataclass
class Example:
    """The rest of an example that waits for its place: ids from ``start`` on; loss begins at ``loss_from``."""

    id: object
    ids: np.ndarray
    loss_from: int = 0
    start: int = 0

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids) - self.start, 1, len(self.ids) - max(self.start, self.loss_from)

    def cut(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next ids fit into so much room."""
        free = max(0, self.loss_from - self.start)
        return min(len(self.ids) - self.start, tokens, free + loss_tokens)


#: A placed piece: example, first id, number of ids, sequence, offset there.
Piece = tuple[Example, int, int, int, int]


def pack(examples: Iterator[Example], limits: Limits, waiting: int = WAITING) -> Iterator[Piece]:
    """Place all ids of all examples; sequences are numbered from 0 and filled one after the other."""
    pool: list[Example] = []
    sequence = held = 0
    for example in examples:
        pool.append(example)
        held += len(example.ids)
        if len(pool) >= waiting and held >= SEQUENCES * limits.tokens:
            while len(pool) > waiting // 2 and held >= SEQUENCES * limits.tokens // 2:
                for piece in _fill(pool, limits, limits.tokens, sequence):
                    held -= piece[2]
                    yield piece
                sequence += 1
    while pool:
        left = sum(len(e.ids) - e.start for e in pool)
        size = limits.tokens if left >= limits.tokens else 1 << (left.bit_length() - 1)
        yield from _fill(pool, limits, size, sequence)
        sequence += 1


def _fill(pool: list[Example], limits: Limits, size: int, sequence: int) -> Iterator[Piece]:
    """Fill one sequence of ``size`` tokens from the pool."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
    room = np.array([size, limits.segments, limits.loss_tokens], np.int64)
    needs = np.array([e.needs() for e in pool], np.int64)
    waits = np.ones(len(pool), bool)
    while room[0] and room[1] and waits.any():
        fits = waits & (needs <= room).all(1)
        if room[1] == 1:  # the last segment has to fill the gap
            fits &= needs[:, 0] == room[0]
        if fits.any():
            chosen = int(np.where(fits, (needs / most) @ (room / most), -1).argmax())
            length = int(needs[chosen, 0])
        else:
            lengths = [e.cut(int(room[0]), int(room[2])) if w else 0 for e, w in zip(pool, waits, strict=True)]
            chosen = int(np.argmax(lengths))
            length = lengths[chosen]
            if not length:
                break
        example = pool[chosen]
        before = example.needs()[2]
        yield example, example.start, length, sequence, size - int(room[0])
        example.start += length
        needs[chosen] = example.needs()
        room -= (length, 1, before - needs[chosen, 2])
        waits[chosen] = needs[chosen, 0] > 0
    pool[:] = [e for e, w in zip(pool, waits, strict=True) if w]


def pack_texts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Pack every text, followed by the end token, into sequences.

    ``tokenizer`` is a tokenizer file that each worker can read.  With
    ``prompt_col``, its text comes first and bears no loss.  Returns one row
    per piece: the id, ``start`` (ids of its example before it), ``length``,
    ``loss_tokens``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        end = np.array([end_token], np.uint32)

        def examples() -> Iterator[Example]:
            for batch in batches:
                prompts = token_ids(batch.column("prompt"), tokenizer) if prompt_col else None
                for row, ids in zip(batch.column("id"), token_ids(batch.column("text"), tokenizer), strict=True):
                    prompt = next(prompts) if prompts else end[:0]
                    yield Example(row, np.concatenate([prompt, ids, end]), len(prompt))

        held: list[Piece] = []
        size = 0
        for piece in pack(examples(), limits):
            held.append(piece)
            size += piece[2]
            if size > 1 << 20:
                yield _rows(held, first, id_type)
                held, size = [], 0
        if held:
            yield _rows(held, first, id_type)

    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    texts = docs.select(*columns, *([F.col(prompt_col).alias("prompt")] if prompt_col else []))
    id_type = to_arrow_type(texts.schema["id"].dataType)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        run,
        f"id {kind}, start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)


def _rows(pieces: list[Piece], first: int, id_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(
        *(
            (
                example.id.as_py(),
                start,
                length,
                max(0, start + length - max(start, example.loss_from)),
                example.ids[start : start + length].astype("<u4").tobytes(),
                len(example.ids),
                first + sequence,
                offset,
            )
            for example, start, length, sequence, offset in pieces
        ),
        strict=True,
    )
    types = [id_type, *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 3]
    names = ["id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document of the ``documents`` table packed into sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by the
    environment variable ``TOKENIZER_DIR`` unless another file is given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
