"""Groups of near-duplicate documents, by MinHash signatures and exact confirmation.

Two documents are linked if their sets of five-word shingles overlap by at least
three quarters (shared over all shingles).  The steps:

1. Documents with equal sets become one *node*, so that copies cost nothing later.
2. Every node's signature is cut into bands; nodes that agree on a band meet in a bucket.
3. Within a bucket, nodes are compared with one pivot instead of each other, at first with
   the node that has most others around it, as an original has among its edited copies.  The
   signatures are compared batch by batch, and a pair is dropped as soon as the
   posterior chance that it is similar enough falls below ``MISS``.  What is left is
   confirmed on the full shingle sets.
4. Confirmed links join nodes into components.  Buckets that still hold several
   components are compared again with other pivots.
5. What is left are pairs of nodes that share a bucket across components.  A node of whose
   shingles too few occur in any other component can have no link and is left out; so
   is a pair whose sizes ask for a greater overlap than that.  All others are compared, so
   that no link between components is lost.  Bitmaps of the shingles rule out most
   pairs that differ too much before any text is fetched.

Defined results: a document without words is linked with nothing; a null id belongs to
a component like any other, but is never its label unless all of its ids are null;
repeated rows fall into one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.words import word_shingles
from domus.session import work_dir

SIMILARITY_PERCENT = 75
HASHES = 128
BAND_ROWS = 4
BATCH = 16
#: Chance at which a pair that is similar enough may be dropped by its signatures.
MISS = 1e-9
#: Rounds in which each bucket is compared with a single pivot.
PIVOT_ROUNDS = 2
#: Words of 64 bits in the bitmap of a node's shingles.
BITMAP_WORDS = 16

_rng = np.random.default_rng(20240229)
_FACTORS = (_rng.integers(0, 1 << 32, HASHES, np.uint64) | np.uint64(1)).astype(np.uint32)
_MASKS = _rng.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of 64-bit shingle hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for start in range(0, len(low), 2048):
        block = (low[start:start + 2048, None] ^ _MASKS) * _FACTORS
        np.minimum(least, (block ^ (block >> np.uint32(15))).min(axis=0), out=least)
    return least


def least_matches(batches: int = HASHES // BATCH, miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair stays in.

    With every similarity equally likely beforehand, the chance of one of t or more
    after m of n equal hashes is that of at most m successes in n + 1 trials of chance t.
    """
    t, bounds = SIMILARITY_PERCENT / 100, []
    for n in range(BATCH, BATCH * batches + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def may_be_similar(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For two arrays of signatures row by row, which pairs survive all batches."""
    alive, equal = np.arange(len(one)), np.zeros(len(one), np.int64)
    for batch, bound in enumerate(least_matches()):
        at = slice(batch * BATCH, (batch + 1) * BATCH)
        equal[alive] += (one[alive, at] == other[alive, at]).sum(axis=1)
        alive = alive[equal[alive] >= bound]
    survives = np.zeros(len(one), bool)
    survives[alive] = True
    return survives


@dataclass
class NearDuplicates:
    """``nodes``: doc_id, row_key, n_shingles and node (null without words); ``components``: node, component."""

    nodes: DataFrame
    components: DataFrame


def row_key() -> Column:
    """A hash of a document's id and text, by which its row is found again."""
    return F.xxhash64("doc_id", "text")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write to the shared folder and read back: computed once, and safe from lost executors."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = word_shingles(text)
            rows.append((len(shingles), int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))),
                         signature(shingles).tobytes()) if len(shingles) else (0, None, None))
        found = pd.DataFrame(rows, columns=["n_shingles", "node", "signature"]).astype({"node": "Int64"})
        found.insert(0, "row_key", batch["row_key"].to_numpy())
        found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
        yield found


def _bands(signed: DataFrame) -> DataFrame:
    """One row for each node and band: a hash of the band's number and values."""
    size = 4 * BAND_ROWS
    return signed.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND_ROWS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * size + 1, F.lit(size))))).alias("band"))


def component_labels(links: DataFrame) -> DataFrame:
    """The least node of every node's component, given undirected ``links`` (a, b).

    In turn, each node's greater neighbours and then its smaller ones are hung on
    the least node around it, until every component is a star.
    """
    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else (
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        kept = moved.filter("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            kept = kept.unionAll(least.select("a", F.col("least").alias("b")))
        return kept.filter("a != b").distinct()

    edges, before = links.filter("a != b").distinct(), None
    while True:
        edges = stored(hung(hung(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _confirmed(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets overlap enough; signatures rule most others out first."""

    @F.pandas_udf("boolean")
    def survives(ones: pd.Series, others: pd.Series) -> pd.Series:
        read = lambda s: np.frombuffer(b"".join(s), np.uint32).reshape(-1, HASHES)
        return pd.Series(may_be_similar(read(ones), read(others)))

    @F.pandas_udf("boolean")
    def overlap(ones: pd.Series, others: pd.Series) -> pd.Series:
        answers = []
        last, pivot = None, None
        for one, other in zip(ones, others):
            if one != last:
                last, pivot = one, word_shingles(one)
            member = word_shingles(other)
            shared = len(np.intersect1d(pivot, member, assume_unique=True))
            answers.append(100 * shared >= SIMILARITY_PERCENT * (len(pivot) + len(member) - shared))
        return pd.Series(answers)

    def beside(frame: DataFrame, column: str) -> DataFrame:
        one = known.select(F.col("node").alias("a"), F.col(column).alias("one"))
        other = known.select(F.col("node").alias("b"), F.col(column).alias("other"))
        return frame.join(other, "b").join(one, "a")

    # Sizes alone already rule out sets of which one is below three quarters of the other.
    sizes = beside(pairs, "n_shingles").filter(
        100 * F.least("one", "other") >= SIMILARITY_PERCENT * F.greatest("one", "other")).select("a", "b")
    likely = stored(beside(sizes, "signature").filter(survives("one", "other")).select("a", "b"), "likely-pairs")
    return beside(likely, "text").filter(overlap("one", "other")).select("a", "b")


def _leftover_pairs(left: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) in the buckets ``left`` (band, node, component) that may yet be similar enough.

    An overlap of p percent takes p / (100 + p) of both sizes together, and a node can
    share no more shingles with another than it shares with all other components.
    So at most (100 - p) / (100 + p) of both sizes together may be shingles of one node
    only.  Those found in no other component are known; of the rest there are at least as
    many as there are bits by which the nodes' bitmaps differ, since a bit tells whether an
    odd number of shingles falls on it.
    """

    @F.pandas_udf("array<long>")
    def shingles(series: pd.Series) -> pd.Series:
        return pd.Series([word_shingles(t).view(np.int64) for t in series])

    nodes = known.join(left.select("node", "component").distinct(), "node")
    held = stored(nodes.select("node", "component", F.explode(shingles("text")).alias("shingle")), "left-shingles")
    elsewhere = held.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("shingle")
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    word = F.expr(f"pmod(shiftright(shingle, 6), {BITMAP_WORDS})")
    bitmap = F.array(*[F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(BITMAP_WORDS)])
    shared = held.join(elsewhere, "shingle").groupBy("node").agg(F.count("*").alias("shared"), bitmap.alias("bits")).join(
        known.select("node", "n_shingles"), "node").filter(
        100 * F.col("shared") >= SIMILARITY_PERCENT * F.col("n_shingles"))
    open_nodes = stored(left.join(shared, "node"), "open-nodes")
    one, other = open_nodes.alias("one"), open_nodes.alias("other")
    enough = (100 + SIMILARITY_PERCENT) * F.least("one.shared", "other.shared") >= SIMILARITY_PERCENT * (
        F.col("one.n_shingles") + F.col("other.n_shingles"))
    apart = F.col("one.n_shingles") - F.col("one.shared") + F.col("other.n_shingles") - F.col("other.shared")
    for k in range(BITMAP_WORDS):
        apart += F.bit_count(F.col("one.bits")[k].bitwiseXOR(F.col("other.bits")[k]))
    near = (100 + SIMILARITY_PERCENT) * apart <= (100 - SIMILARITY_PERCENT) * (
        F.col("one.n_shingles") + F.col("other.n_shingles"))
    return one.join(other, (F.col("one.band") == F.col("other.band"))
                    & (F.col("one.component") < F.col("other.component")) & enough & near).select(
        F.col("one.node").alias("a"), F.col("other.node").alias("b"))


def near_duplicates(documents: DataFrame) -> NearDuplicates:
    """Find the components of linked documents among all rows of ``documents`` (doc_id, text)."""
    documents = documents.select("doc_id", row_key().alias("row_key"), "text")
    signed = stored(documents.mapInPandas(
        _signed, "doc_id long, row_key long, n_shingles long, node long, signature binary"), "signatures")
    nodes = signed.select("doc_id", "row_key", "n_shingles", "node")
    single = signed.filter("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))

    bands = _bands(single)
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stored(bands.join(shared, "band"), "buckets")
    around = buckets.groupBy("node").agg(F.sum("n").alias("around"))
    buckets = stored(buckets.drop("n").join(around, "node"), "weighed-buckets")
    # Only nodes that share a bucket are ever compared; their texts are fetched once.
    met = buckets.select("node").distinct()
    known = stored(single.join(met, "node").join(documents, "row_key").groupBy("node").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"),
        F.min("text").alias("text")), "met-nodes")

    components = None
    for turn in range(PIVOT_ROUNDS + 1):
        placed = buckets.withColumn("component", F.col("node")) if components is None else (
            buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
        # In later rounds any other node may be the pivot, as the central one has met all.
        order = F.struct(F.lit(0) if turn else -F.col("around"), F.xxhash64("node", F.lit(turn)))
        mixed = placed.groupBy("band").agg(
            F.min("component").alias("least"), F.max("component").alias("most"),
            F.min_by("node", order).alias("pivot"),
            F.min_by("component", order).alias("of")).filter("least != most")
        if turn < PIVOT_ROUNDS:
            pairs = placed.join(mixed.select("band", "pivot", "of"), "band").filter("component != of").select(
                F.col("pivot").alias("a"), F.col("node").alias("b"))
        else:
            pairs = _leftover_pairs(placed.join(mixed.select("band"), "band"), known)
        found = stored(_confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                                   known), "links")
        components = component_labels(found if components is None else found.unionAll(components))
    return NearDuplicates(nodes, components)


def labelled_components(found: NearDuplicates) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its least doc_id) and kept."""
    placed = found.nodes.join(found.components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    labels = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("label"))
    return placed.join(labels, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` less all but one of each component, the one with the least doc_id.

    Rows without words all stay; of repeated rows one stays.
    """
    found = near_duplicates(documents)
    placed = found.nodes.join(found.components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = placed.filter("component is not null").groupBy("component").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("__row")).select(
        "__row", F.lit(0).cast("long").alias("__copy"))
    wordless = placed.filter("component is null").select(F.col("row_key").alias("__row")).distinct().withColumn(
        "__copy", F.lit(None).cast("long"))
    return (documents.withColumn("__row", row_key()).join(kept.unionAll(wordless), "__row")
            .withColumn("__copy", F.coalesce("__copy", F.monotonically_increasing_id() + 1))
            .dropDuplicates(["__row", "__copy"]).drop("__row", "__copy"))
