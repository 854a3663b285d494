"""Packing tokenised documents into training sequences of a fixed length.

Each document's last part below a full window goes where it leaves the partly
filled windows most evenly spread: of all fill levels it would fit, the one after
which the sum of squared counts of windows per level is smallest.  Levels with
many windows are thus drained and hardly any window stays open.

Every Spark task packs the documents it reads, so nothing is shuffled.  What is
left open at a task's end is cut to whole windows, and the last rest into powers
of two, so no padding is needed at all.

Defined results: a null or empty text is the end token alone; repeated rows are
packed each; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 2048
END_TOKEN = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
#: Words whose ids a worker remembers, besides as many older ones.
REMEMBERED_WORDS = 250_000
#: ASCII separators that ``str.split`` takes for white space and tokenizers don't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: The first character after the composed Latin letters.
_AFTER_LATIN = "\u0250"
_PLAIN_WORDS = re.compile(r"[^ \t\r\n]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts as their tokenizer file says, but each distinct word only once.

    For tokenizers that drop white space and encode the matches of a split
    pattern between it by themselves, as bytes.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.specials = [t["content"] for t in json.loads(self.tokenizer.to_str())["added_tokens"]]
        self.normalize, self.tokenize = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        self.words = RecentWords(self, {})

    def encode_part(self, part: str) -> bytes:
        """The ids of a match of the split pattern."""
        if not part.isascii():
            part = part.encode("utf-8", "replace").decode("latin-1")
        if not (part.isascii() and part.isprintable()):
            part = part.translate(self.letters)
        return array("I", [t.id for t in self.tokenize(part)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if any(token in text for token in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words = _PLAIN_WORDS.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words = RecentWords(self, dict(self.words))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")


class RecentWords(dict):
    """The ids of words by word; those in ``older`` are taken over when they occur again, the rest is forgotten."""

    def __init__(self, tokenizer: WordTokenizer, older: dict[str, bytes]):
        super().__init__()
        self.tokenizer, self.older = tokenizer, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            by = self.tokenizer
            # Latin letters only need lower case; other scripts may be composed differently.
            if word.isascii() or (word.isalpha() and max(word) < _AFTER_LATIN):
                lower = word.lower()
                parts = [lower] if lower.isalpha() else by.split(lower)
                ids = by.encode_part(word) if parts == [word] else b"".join([self[p] for p in parts])
            else:
                ids = b"".join(map(by.encode_part, by.split(by.normalize(word))))
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Places pieces into windows; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, first_sequence: int = 0):
        self.window = window
        self.next_sequence = first_sequence
        self.open: list[list[list]] = [[] for _ in range(window)]  # windows by fill level
        self.counts = np.zeros(window + 1, np.int64)  # how many there are; 0 and full count as none

    def level_for(self, size: int) -> int:
        """The fill level to put ``size`` tokens on, 0 for a new window."""
        levels = self.counts[:self.window - size + 1]
        # Moving a window from level h to h + size changes the sum of squares by 2 * (this + 1).
        change = (self.counts[size:] - levels).astype(np.float64)
        change[-1] -= 0.5  # a filled window leaves no level behind
        worse = np.where(levels > 0, change, np.inf)
        worse[0] = self.counts[size] - 0.5  # a new window had no level before
        return len(worse) - 1 - int(np.argmin(worse[::-1]))  # the fullest of equals

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yields the pieces of every window that is full."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield from self._close([(doc_id, start, ids[start:start + self.window], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        pieces.append((doc_id, whole, ids[whole:], len(ids)))
        if level:
            self.counts[level] -= 1
        if level + size == self.window:
            yield from self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_sequence, offset
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Yield what is still open, fullest windows first, cut to full windows and powers of two."""
        left = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        tokens = sum(len(piece[2]) for piece in left)
        room, current = 0, []
        for doc_id, start, ids, total in left:
            while len(ids):
                if not room:
                    room = min(self.window, 1 << (tokens.bit_length() - 1))
                taken = ids[:room]
                current.append((doc_id, start, taken, total))
                start, ids = start + len(taken), ids[len(taken):]
                room, tokens = room - len(taken), tokens - len(taken)
                if not room:
                    yield from self._close(current)
                    current = []


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise and pack ``documents`` (doc_id, text); one row per piece.

    A piece has its document's id, where it starts among the document's tokens,
    its ids (little-endian unsigned 32-bit), the sequence it lies in and where.
    ``window`` must be a power of two.  The tokenizer file must be readable
    under the same path on every executor.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(tokenizer_path).encode
        packer = Packer(window, TaskContext.get().partitionId() << 36)
        end = np.array([end_token], "<u4")
        columns = [c.split()[0] for c in PIECES.split(", ")]
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                rows.extend(packer.add(None if pd.isna(doc_id) else int(doc_id),
                                       np.concatenate([encode(text), end])))
                if len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(pack, PIECES)
