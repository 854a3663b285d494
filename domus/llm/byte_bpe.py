"""Byte-level byte-pair encoding and decoding of whole texts, from a file of merge ranks.

Each distinct word is encoded once per task: its bytes are merged pair by pair, the
lowest rank first, until no neighbouring pair has a rank.  Texts are then put
together from the ids of their words.  Decoding joins the bytes behind the ids.

Defined results: a null or empty text has no ids; whatever the text, decoding its
ids gives back its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from domus.llm.words import Remembered

#: How the tokenizer splits texts into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The same split with all that is not white space left together: a few times faster, and texts repeat these chunks.
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Chunks whose ids a worker remembers; beyond it starts afresh.
REMEMBERED_CHUNKS = 800_000


#: Words of more bytes are merged with a heap.
LONG_WORD = 500
NO_RANK = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string, from lines of a base64 string and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: merge the neighbouring parts of the lowest rank, leftmost first, to the end."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    rank = ranks.get
    cuts = list(range(len(word) + 1))
    pairs = [rank(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)]  # of the parts from cuts i to i + 2
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(word[cuts[i]:cuts[i + 2]], NO_RANK)
        if i:
            pairs[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], NO_RANK)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with the pairs in a heap, which very long words need to end in time."""
    size = len(word)
    ends = list(range(1, size + 1))  # where the part that starts here ends, 0 for none
    before = list(range(-1, size))  # the start of the part that ends here
    pairs = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[start], ends[middle], before[end] = end, 0, start
        if end < size and (rank := ranks.get(word[start:ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, ends[end]))
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heapq.heappush(pairs, (rank, before[start], start, end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


class ByteEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, and back."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.words = Remembered(self._encode_word)
        self.chunks = Remembered(lambda chunk: b"".join(map(self.words.__getitem__, self.split(chunk))))

    def _encode_word(self, word: str) -> bytes:
        return array("I", merge_word(word.encode("utf-8", "replace"), self.ranks)).tobytes()

    def encode(self, text: str | None) -> bytes:
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
            self.words.clear()
        return b"".join(map(self.chunks.__getitem__, _CHUNKS.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids or b"").cast("I")))


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> ByteEncoder:
    return ByteEncoder(read_ranks(ranks_path))


def encoded(text: Column | str, ranks_path: str) -> Column:
    """A column with the ids of ``text``, packed as little-endian unsigned 32-bit numbers.

    The rank file must be readable under the same path on every executor.
    """

    @F.pandas_udf(BinaryType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([encoder(ranks_path).encode(t) for t in texts], dtype=object)

    return of(text)


def decoded(ids: Column | str, ranks_path: str) -> Column:
    """A column with the bytes of the text behind packed ``ids``."""

    @F.pandas_udf(BinaryType())
    def of(packed: pd.Series) -> pd.Series:
        return pd.Series([encoder(ranks_path).decode(p) for p in packed], dtype=object)

    return of(ids)


def encoded_and_decoded(text: Column | str, ranks_path: str) -> Column:
    """A column with both ``ids`` and the bytes they decode to, ``decoded``; each text is encoded once."""

    @F.pandas_udf("ids binary, decoded binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        coder = encoder(ranks_path)
        ids = [coder.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return of(text)
