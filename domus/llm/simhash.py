"""Groups of documents whose 64-bit SimHash fingerprints nearly agree, by multi-index hashing.

A bit of a fingerprint is set if it is set in over half of the hashes of the text's
three-word shingles, so texts with most shingles in common differ in few bits.  Two
fingerprints are linked if they differ in at most three bits.  Then one of their two
32-bit segments differs in at most one bit, so the search goes by segment:

1. Equal fingerprints become one, so that copies cost nothing later.
2. Each segment has a table of its values.  Every fingerprint looks up its own segments and
   those with one more bit set; of two segments that differ in one bit, one lacks it.
3. The matches are compared in all bits.

A segment value shared by more than ``crowd`` fingerprints would match each of them with
all others.  These fingerprints are linked without pairs instead: each is hung on the
least one within a bit of every point that lies within two bits of it.  Two
fingerprints at most three bits apart have such a point in common, and two that meet at one
are at most three bits apart, so no link is lost or added.

Defined results: texts without words have the fingerprint zero and are linked like any
others; a null id is never the label of its component unless all of its ids are null;
repeated rows fall into one component; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.near_duplicates import component_labels, stored

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS_APART = 3
#: Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 15
#: Fingerprints that may share a segment's value and still be compared one by one.
CROWD = 256


def simhash(text: str | None) -> int:
    """The fingerprint of a text, from 0 to 2**64 - 1."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(SHINGLE_WORDS, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        shingles = map(slice, starts[at:at + BLOCK].tolist(), last[at:at + BLOCK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, shingles), repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def simhash_print(text: Column | str) -> Column:
    """A column with the fingerprint of ``text`` as a long, whose bits are the fingerprint's."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _segments(prints: DataFrame) -> DataFrame:
    """Two rows for each fingerprint: the key of either segment, its value and in bit 32 which one it is."""
    return prints.select("print", F.explode(F.expr(
        "array(print & 4294967295L, shiftrightunsigned(print, 32) | 4294967296L)")).alias("key"))


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of ``prints`` at most three bits apart, without comparing pairs."""
    beside = "transform(sequence(0, 63), i -> print ^ shiftleft(1L, i))"
    two_apart = "flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j -> print ^ shiftleft(1L, i) ^ shiftleft(1L, j))))"
    near = prints.select("print", F.explode(F.expr(f"concat(array(print), {beside})")).alias("point"))
    hubs = near.groupBy("point").agg(F.min("print").alias("hub"))
    reach = near.unionAll(prints.select("print", F.explode(F.expr(two_apart)).alias("point")))
    return reach.join(hubs, "point").filter("print != hub").select(F.col("hub").alias("a"), F.col("print").alias("b")).distinct()


def linked_prints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``prints`` (print) that join all at most three bits apart."""
    table = _segments(prints)
    lookups = table.select("print", F.explode(F.expr(
        "array_distinct(concat(array(key), transform(sequence(0, 31), i -> key | shiftleft(1L, i))))")).alias("key"))
    crowded = table.groupBy("key").count().filter(F.col("count") > crowd).select("key")
    sparse = table.join(crowded, "key", "left_anti").select("key", F.col("print").alias("match"))
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("match")))
    found = lookups.join(sparse, "key").filter((F.col("print") != F.col("match")) & (apart <= MOST_BITS_APART))
    packed = stored(lookups.join(crowded, "key", "left_semi").select("print").distinct(), "crowded-prints")
    return found.select(F.col("print").alias("a"), F.col("match").alias("b")).unionAll(_crowded_links(packed))


def simhash_components(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the least doc_id that can be reached over links.
    """
    printed = stored(documents.select("doc_id", simhash_print("text").alias("print")), "simhash-prints")
    # Counted first: however many rows share a fingerprint, one goes on.
    prints = stored(printed.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-prints")
    components = component_labels(stored(linked_prints(prints.select("print"), crowd), "simhash-links"))
    placed = prints.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    labels = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return printed.join(placed.join(labels, "component").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
