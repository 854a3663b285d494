"""Document fingerprints: threshold-scaled sketches of a text's byte shingles.

Every distinct run of eight bytes is hashed to 32 bits, and all hashes below a
fixed threshold stay (one in eight of them).  A sketch therefore grows with its
text, sketches of parts merge into the sketch of the whole, and a short text can
be measured against a very long one.  Seven zero bytes stand before and after a text, so that
the shortest texts have several shingles too.

A fingerprint is a string of eight hexadecimal digits per hash, in ascending
order.  Defined results: a null or empty text has the empty fingerprint, as may a text of a few
bytes; equal texts have equal fingerprints; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from domus.llm.words import mix

SHINGLE_BYTES = 8
THRESHOLD = (1 << 32) // 8
BLOCK_BYTES = 1 << 20


def sketch(text: str | None, threshold: int = THRESHOLD) -> np.ndarray:
    """The shingle hashes of a text below the threshold, ascending."""
    if not text:
        return np.zeros(0, np.uint32)
    around = bytes(SHINGLE_BYTES - 1)
    raw = np.frombuffer(around + text.encode("utf-8", "replace") + around, np.uint8)
    kept = np.zeros(0, np.uint32)
    for start in range(0, len(raw) - SHINGLE_BYTES + 1, BLOCK_BYTES):
        block = raw[start:start + BLOCK_BYTES + SHINGLE_BYTES - 1]
        shingles = np.lib.stride_tricks.sliding_window_view(block, SHINGLE_BYTES)
        hashes = (mix(np.ascontiguousarray(shingles).view(np.uint64).ravel()) >> np.uint64(32)).astype(np.uint32)
        kept = merged(kept, hashes[hashes < threshold])
    return kept


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.unique(np.concatenate([one, other]))


def resemblance(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated shared shingles over all shingles of both; 1 for two empty sketches."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    total = len(one) + len(other) - shared
    return shared / total if total else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 for an empty part."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def to_fingerprint(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def from_fingerprint(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u4").astype(np.uint32)


def fingerprint(text: Column | str) -> Column:
    """A column with the fingerprint of ``text``."""

    @F.pandas_udf(StringType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([to_fingerprint(sketch(t)) for t in texts], dtype=object)

    return of(text)


def fingerprint_resemblance(one: Column | str, other: Column | str) -> Column:
    """A column with the estimated likeness, 0 to 1, of the texts behind two fingerprints."""

    @F.pandas_udf(DoubleType())
    def of(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([resemblance(from_fingerprint(a), from_fingerprint(b))
                          for a, b in zip(ones, others)], dtype="float64")

    return of(one, other)


def fingerprint_containment(part: Column | str, whole: Column | str) -> Column:
    """A column with the estimated share of one fingerprint's text found in the other's."""

    @F.pandas_udf(DoubleType())
    def of(parts: pd.Series, wholes: pd.Series) -> pd.Series:
        return pd.Series([containment(from_fingerprint(a), from_fingerprint(b))
                          for a, b in zip(parts, wholes)], dtype="float64")

    return of(part, whole)
