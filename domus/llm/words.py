"""Word hashing shared by the text models and the word-shingle operators."""

from __future__ import annotations

import zlib

import numpy as np
import xxhash

class Remembered(dict):
    """A function's results by argument, worked out when first looked up."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        found = self[key] = self.function(key)
        return found


#: ASCII characters that are not letters become spaces, so ``word!!`` and ``(word)`` are ``word``.
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters (and non-ASCII characters) of a text; none for null."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()


def hashed_words(text: str | None, buckets: int) -> np.ndarray:
    """The bucket of every letter word of ``text``, in text order; ``buckets`` is a power of two."""
    words = letter_words(text)
    return (np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32(buckets - 1)).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, with A-Z lower-cased.

    Words are separated by ASCII white space.  A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    joined = np.zeros(runs, np.uint64)
    for k in range(size):
        joined = mix(joined + hashes[k:k + runs])
    return np.unique(joined)
