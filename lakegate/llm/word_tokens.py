"""Token ids of whole Arrow text columns for a tokenizer whose tokens never span white space.

Running a subword tokenizer over every word of a corpus repeats the same work
for each occurrence.  Here texts are split, with array operations, into pieces
at places where the tokenizer always starts a new word (white space, and
between a letter and a punctuation mark other than the apostrophe), each
distinct piece is tokenized once per worker, and the ids are put together
from its stored ids.  The result equals ``Tokenizer.encode(text,
add_special_tokens=False)``, special tokens spelt out in a text included.

Pieces are told apart by 64-bit hashes.  A worker forgets all pieces when it
holds ``KEPT_PIECES`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakegate.llm import rolling

KEPT_PIECES = 1_500_000

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~np.isin(_BYTES, list(b"0123456789'"))


class PieceIds:
    """The token ids of every piece seen so far, in flat arrays sorted by the pieces' hashes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Tokenize new pieces and keep their ids."""
        found: list[list[int]] = [[] for _ in pieces]
        plain = [p.isascii() and p.isalpha() for p in pieces]
        rest = [i for i, p in enumerate(plain) if not p]
        for i, p in enumerate(plain):
            if p:  # one word of ASCII letters needs no normalising and splitting
                found[i] = [t.id for t in self.tokenizer.model.tokenize(pieces[i])]
        if rest:
            out = self.tokenizer.encode([pieces[i] for i in rest], is_pretokenized=True, add_special_tokens=False)
            for token, word in zip(out.ids, out.word_ids, strict=True):
                found[rest[word]].append(token)
        counts = np.array([len(x) for x in found], np.int64)
        starts = len(self.ids) + np.cumsum(counts) - counts
        at = np.searchsorted(self.keys, keys)
        self.ids = np.concatenate([self.ids, np.array([t for x in found for t in x], np.uint32)])
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)

    def of_slice(self, part: rolling.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice end to end, and where each text's ids start (and one end)."""
        data, starts, ends = _pieces(part)
        hashes = rolling.hash_between(rolling.running_sums(data), starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KEPT_PIECES:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = np.flatnonzero(~known)
            text = data.tobytes()
            self.add(keys[new], [text[starts[i] : ends[i]].decode() for i in first[new].tolist()])
            at = np.searchsorted(self.keys, keys)
        at = at[inverse]
        counts = self.counts[at]
        done = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(self.starts[at] - done[:-1], counts) + np.arange(done[-1])
        return self.ids[source], done[np.searchsorted(starts, part.offsets)]


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """The worker's pieces; they stay for its next tasks."""
    return PieceIds(path)


def token_ids(column: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each text of a column; nulls have none."""
    pieces = piece_ids(path)
    for part in rolling.slices(column):
        ids, offsets = pieces.of_slice(part)
        text = part.data.tobytes()
        marked = [s for s in pieces.special if s.encode() in text]
        for i in range(len(part)):
            own = text[part.offsets[i] : part.offsets[i + 1]] if marked else b""
            if any(s.encode() in own for s in marked):
                yield np.array(pieces.tokenizer.encode(own.decode(), add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[offsets[i] : offsets[i + 1]]


def _pieces(part: rolling.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slice in lower case, and the starts and ends of its pieces."""
    raw = part.data
    data = _LOWER[raw]
    n = len(raw)
    # Latin-1 letters in UTF-8 are C3 and a second byte; D7 and F7 are signs.
    second = np.flatnonzero(raw == 0xC3) + 1
    second = second[second < n]
    second = second[(raw[second] != 0x97) & (raw[second] != 0xB7)]
    data[second] |= np.where(raw[second] < 0x9F, 0x20, 0).astype(np.uint8)
    letter_end, letter_start = _LETTER[raw], _LETTER[raw]
    letter_end[second], letter_start[second - 1] = True, True
    mark, inside = _MARK[raw], ~_SPACE[raw]
    new = np.ones(n + 1, bool)  # a piece may start here
    if n:
        new[1:n] = ~inside[:-1] | (letter_end[:-1] & mark[1:]) | (mark[:-1] & letter_start[1:]) | ~inside[1:]
        new[part.offsets] = True
    starts = np.flatnonzero(new[:-1] & inside)
    ends = np.flatnonzero(new[1:] & inside) + 1
    return data, starts, ends
