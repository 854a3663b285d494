"""Removing long passages that occur more than once in a corpus, exactly, by suffix sorting.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is
removed; strings never cross documents.  Sorting all suffixes of a large corpus in
one place is impossible, so strings are first dealt out such that equal ones meet:

1. Every ``length``-byte window has an anchor, its 32 bytes with the least hash.  Runs of
   windows on the same anchor form a *piece* of text.  Only pieces whose anchor occurs
   more than once can repeat; all others are done.
2. Equal pieces repeat as a whole and go on as one.
3. Pieces that share an anchor but differ are gathered in bounded buckets.  There, their
   32-byte blocks, counted from the anchor, are sorted as suffixes; neighbours in that
   order that share enough blocks hold all windows that can be equal, and those are
   compared by their hashes.  An anchor with very many different pieces is spread over
   several buckets, whose window hashes are then compared across buckets.
4. The repeated stretches of each document are joined and cut out.

Defined results: a null text is empty and loses nothing; repeated rows repeat each other;
a text below ``length`` bytes is kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.suffix_order import suffix_order
from domus.llm.words import mix
from domus.session import work_dir

LENGTH = 400
BLOCK = 32
#: Bytes of pieces that one bucket holds on average.
BUCKET_BYTES = 2 << 20
#: Most different pieces of one anchor that a bucket holds on average.
BUCKET_PIECES = 4096
#: Rows of one repeated string that may meet in one task.
TASK_COPIES = 10_000
#: Bytes of a text whose anchors are found at once.
STRETCH = 1 << 22


def byte_runs(raw: np.ndarray, sizes: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Hashes of the runs of bytes from every position, for run lengths that are powers of two."""
    hashes, size, found = mix(raw.astype(np.uint64) + np.uint64(1)), 1, {}
    while True:
        if size in sizes:
            found[size] = hashes
        if size >= max(sizes):
            return found
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2


def window_hashes(raw: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The hash of the ``length`` bytes from every position."""
    powers = tuple(1 << k for k in range(length.bit_length()) if length >> k & 1)
    runs, count = byte_runs(raw, powers), len(raw) - length + 1
    total, at = np.zeros(count, np.uint64), 0
    for power in powers:
        total = mix(total + runs[power][at:at + count])
        at += power
    return total


def pieces(raw: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """Split a text's windows by anchor: start, number of windows, the anchor's offset and hash, content hash."""
    spread = length - BLOCK + 1  # places of an anchor within its window
    for begin in range(0, len(raw) - length + 1, STRETCH):
        part = raw[begin:begin + STRETCH + length - 1]
        hashes = mix(byte_runs(np.frombuffer(part, np.uint8), (BLOCK,))[BLOCK])
        count = len(hashes)
        # The top bits of the hash with the place below them: the least one is the leftmost of the least.
        ranked = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(count, dtype=np.uint64)
        rows = np.append(ranked, np.full(-count % spread, 0xFFFFFFFFFFFFFFFF, np.uint64)).reshape(-1, spread)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = count - spread + 1
        anchors = (np.minimum(behind[:windows], ahead[spread - 1:spread - 1 + windows])
                   & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        ends = np.append(starts[1:], windows)
        found = hashes[anchors[starts]].view(np.int64)
        for start, end, anchor, value in zip(starts.tolist(), ends.tolist(), anchors[starts].tolist(), found.tolist()):
            content = xxhash.xxh3_64_intdigest(part[start:end + length - 1])
            yield begin + start, end - start, anchor - start, value, content - (content >> 63 << 64)


def repeated_windows(texts: list[bytes], offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Windows that can equal another one of the given pieces: the piece each lies in, and its start there.

    ``offsets`` has where in each piece its anchor lies.  The pieces' blocks are
    sorted as suffixes; a window counts if the blocks wholly inside it also follow each other elsewhere.
    """
    inside = (length - BLOCK + 1) // BLOCK  # blocks that lie wholly in any window
    first = offsets % BLOCK
    blocks = [byte_runs(np.frombuffer(t, np.uint8), (BLOCK,))[BLOCK][o::BLOCK] for t, o in zip(texts, first.tolist())]
    counts = np.array([len(b) for b in blocks])
    _, names = np.unique(np.concatenate(blocks), return_inverse=True)
    # Two and up are blocks, one ends a piece, zero ends it all.
    piece = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(names)) + piece
    symbols = np.ones(len(names) + len(texts) + 1, np.int64)
    symbols[at] = names + 2
    symbols[-1] = 0
    order = suffix_order(symbols)

    padded = np.append(symbols, np.zeros(inside, np.int64))
    same = np.ones(len(order) - 1, bool)  # whether a suffix and the next in order share ``inside`` blocks
    for k in range(inside):
        here = padded[order + k]
        same &= (here[1:] == here[:-1]) & (here[1:] > 1)
    alike = np.zeros(len(symbols), bool)
    alike[order[1:][same]] = True
    alike[order[:-1][same]] = True

    chosen = np.flatnonzero(alike[at])
    owner = piece[chosen]
    begins = np.append(0, np.cumsum(counts)[:-1])
    # Of the windows whose first whole block this is, the last one starts with it.
    starts = (first[owner] + (chosen - begins[owner]) * BLOCK)[:, None] - np.arange(BLOCK)
    windows = np.array([len(t) for t in texts]) - length + 1
    fits = (starts >= 0) & (starts < windows[owner][:, None])
    return np.broadcast_to(owner[:, None], starts.shape)[fits], starts[fits]


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _repeated(rows: DataFrame, counts: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys ``counts`` gives more than one of.  ``counts`` has each key once, with its ``copies``.

    Strings with very many copies are few, so these are sent to the rows; only the other rows are shuffled.
    """
    counts = _stored(counts.filter("copies > 1").select(*keys, "copies"), "repeated")
    common = F.broadcast(counts.filter(F.col("copies") > TASK_COPIES).select(*keys))
    others = counts.filter(F.col("copies") <= TASK_COPIES).select(*keys)
    return rows.join(common, [*keys], "left_semi").unionByName(
        rows.join(common, [*keys], "left_anti").join(others, [*keys], "left_semi"))


def _judge_bucket(length: int):
    """For one bucket: stretches of single pieces that repeat, and window hashes that other buckets may have."""

    def judge(bucket: pd.DataFrame) -> pd.DataFrame:
        texts = bucket["piece"].tolist()
        owner, starts = repeated_windows(texts, bucket["anchor_at"].to_numpy(np.int64), length)
        hashes = np.zeros(len(owner), np.uint64)
        order = np.argsort(owner, kind="stable")
        owner, starts = owner[order], starts[order]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[k], bounds[k + 1])
            hashes[own] = window_hashes(np.frombuffer(texts[k], np.uint8), length)[starts[own]]
        copies = bucket["copies"].to_numpy(np.int64)
        _, group = np.unique(hashes, return_inverse=True)
        repeats = np.bincount(group, weights=np.minimum(copies[owner], 2)) >= 2 if len(group) else np.zeros(0, bool)
        single = copies[owner] == 1
        hit = repeats[group] & single if len(group) else single
        found = pd.DataFrame({"row": owner[hit], "from": starts[hit]}).sort_values(["row", "from"])
        fresh = (found["row"].diff() != 0) | (found["from"].diff() != 1)
        runs = found.groupby(fresh.cumsum()).agg(row=("row", "first"), first=("from", "min"), last=("from", "max"))
        result = pd.DataFrame({
            "row_key": bucket["row_key"].to_numpy()[runs["row"]],
            "from": bucket["start"].to_numpy()[runs["row"]] + runs["first"],
            "to": bucket["start"].to_numpy()[runs["row"]] + runs["last"] + length, "window": None, "copies": 0})
        spread = np.flatnonzero(bucket["spread"].to_numpy())
        across = [result]
        for k in spread.tolist():
            own = window_hashes(np.frombuffer(texts[k], np.uint8), length).view(np.int64)
            begin = bucket["start"].iloc[k] + np.arange(len(own))
            across.append(pd.DataFrame({"row_key": bucket["row_key"].iloc[k], "from": begin, "to": begin + length,
                                        "window": own, "copies": min(copies[k], 2)}))
        return pd.concat([a for a in across if len(a)] or [result]).astype({"window": "Int64"})

    return judge


def repeated_spans(documents: DataFrame, length: int = LENGTH, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Stretches of repeated text: row_key, from, to.  ``documents`` has row_key and raw (the text's bytes)."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *piece) for key, raw in zip(batch["row_key"], batch["raw"]) for piece in pieces(raw, length)]
            yield pd.DataFrame(rows, columns=["row_key", "start", "windows", "anchor_at", "anchor", "content"])

    found = _stored(documents.select("row_key", "raw").mapInPandas(
        split, "row_key long, start long, windows int, anchor_at int, anchor long, content long"), "pieces")
    place = F.struct("row_key", "start", "windows", "anchor_at")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).filter("variants > 1")
    differing = _stored(distinct.join(variants, "anchor").select("anchor", "content", "copies", "variants", "place.*"),
                        "differing-pieces")

    copied = _repeated(found, distinct, "anchor", "content").select(
        "row_key", F.col("start").alias("from"), (F.col("start") + F.col("windows") + (length - 1)).alias("to"))

    total = differing.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    salts = F.ceil(F.col("variants") / bucket_pieces)
    bucket = F.pmod(F.xxhash64("anchor", F.pmod("content", salts)), F.lit(int(total // BUCKET_BYTES) + 1))
    judged = differing.join(documents.select("row_key", "raw"), "row_key").select(
        "row_key", "start", "anchor_at", "copies", (salts > 1).alias("spread"), bucket.alias("bucket"),
        F.substring("raw", (F.col("start") + 1).cast("int"), F.col("windows") + (length - 1)).alias("piece"))
    judged = _stored(judged.groupBy("bucket").applyInPandas(
        _judge_bucket(length), "row_key long, `from` long, `to` long, window long, copies int"), "judged-pieces")
    across = judged.filter("window is not null")
    repeats = across.groupBy("window").agg(F.sum("copies").alias("copies"))
    return copied.unionAll(judged.filter("window is null").select("row_key", "from", "to")).unionAll(
        _repeated(across, repeats, "window").select("row_key", "from", "to"))


def remove_repeated_text(documents: DataFrame, text: str = "text", length: int = LENGTH,
                         bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Cut repeated passages out of column ``text``.

    Adds ``kept`` (the bytes left, in order) and ``removed`` (the stretches cut, as start and end
    bytes of the input), in place of columns of these names; all others stay as they are.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns
                                        if c.lower() not in ("kept", "removed")]).alias("document"), raw.alias("raw"))
    keyed = keyed.withColumn("row_key", F.xxhash64("document.doc_id", "raw"))
    spans = repeated_spans(keyed, length, bucket_pieces).groupBy("row_key").agg(
        F.collect_set(F.struct("from", "to")).alias("spans"))

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(raws: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, found in zip(raws, stretches):
            joined: list[list[int]] = []
            for begin, end in sorted((s["from"], s["to"]) for s in (found if found is not None else ())):
                if joined and begin <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([begin, end])
            edges = [0, *(x for pair in joined for x in pair), len(whole)]
            rows.append((b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])),
                         [{"start": a, "end": b} for a, b in joined]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    return keyed.join(spans, "row_key", "left").withColumn("cut", cut("raw", "spans")).select("document.*", "cut.*")
