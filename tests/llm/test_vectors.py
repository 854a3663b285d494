"""Whitening, clustering and SimHash groups on small rows made up for these tests, against plain versions."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from domus.llm.centroids import cluster_vectors
from domus.llm.simhash import simhash, simhash_components
from domus.llm.whitening import eigenvectors, whiten

NAN, INF = float("nan"), float("inf")
VECTORS = "label string, vec_id long, embedding array<float>, cluster int"


def vector_rows(size: int, count: int = 300) -> list[tuple]:
    rng = np.random.default_rng(size)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 9
    rows = [("a", k, [float(np.float32(x)) for x in v], 7) for k, v in enumerate(mixed)]
    odd = [("b", 900, None, 1), ("b", 901, [None] + [0.5] * (size - 1), 1), (None, 902, [NAN] * size, None),
           ("b", 903, [INF] + [0.0] * (size - 1), 1), ("b", 904, [], 1), ("b", 905, [0.25] * (size - 1), 1)]
    return rows + rows[:5] + odd


def usable(rows: list[tuple], size: int) -> list[tuple[int, list[float]]]:
    return [(r[1], r[2]) for r in rows if r[2] is not None and len(r[2]) == size
            and all(x is not None and abs(x) < INF for x in r[2])]


def test_whitening_equals_a_plain_decomposition(spark):
    rows = vector_rows(12)
    kept = usable(rows, 12)
    whole = np.array([np.floor(np.array(v, np.float64) * 1024).astype(int) + 100000 for _, v in kept])
    n, sums = len(whole), whole.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - sums / n) @ basis[:, ::-1] / np.sqrt(values[::-1])
    found = whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert len(found) == 8 * n
    assert {r["n"] for r in found} == {n}
    deviations = {i: int(((n * x - sums) ** 2).sum()) for (i, _), x in zip(kept, whole)}
    assert all(r["deviation"] == deviations[r["vec_id"]] for r in found)
    place = {i: k for k, (i, _) in enumerate(kept)}
    for component in range(1, 9):
        column = [(expected[place[r["vec_id"]], component - 1], r["whitened"]) for r in found if r["component"] == component]
        sign = np.sign(column[0][0] * column[0][1])
        assert np.allclose([a * sign for a, _ in column], [b for _, b in column], atol=1e-9)
        share = {r["explained"] for r in found if r["component"] == component}
        assert list(share) == [pytest.approx(values[-component] / values.sum())]
    assert max(r["identity_error"] for r in found) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1e-3], [1, 1 + 1e-9, 1 + 2e-9, 1 + 1e-6, 3], [2] * 6, [7], [1e6, 1, 0, 0]])
def test_clustered_eigenvalues_are_told_apart(values):
    rng = np.random.default_rng(len(values))
    basis = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    basis = basis + basis @ (np.eye(len(values)) - basis.T @ basis) / 2
    matrix = basis @ np.diag(np.array(values, np.longdouble)) @ basis.T
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-13, atol=1e-13 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    rest = matrix @ vectors - vectors * found
    assert np.abs(rest).max() < 1e-15 * max(values)
    for k, value in enumerate(sorted(values, reverse=True)):
        if values.count(value) == 1:
            at = values.index(value)
            gap = min((abs(value - v) for v in values[:at] + values[at + 1:]), default=1.0)
            off = vectors[:, k] - basis[:, at] * np.sign(vectors[:, k] @ basis[:, at])
            assert np.abs(off).max() < 1e-15 + 1e-18 * max(values) / gap


def test_whitening_of_few_or_equal_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert whiten(empty).count() == 0
    assert whiten(empty).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten(spark.createDataFrame([("a", 1, [0.5, 1.0], 1)] * 3, VECTORS)).count() == 0
    line = whiten(spark.createDataFrame([("a", k, [float(k), 2.0 * k], 1) for k in range(4)], VECTORS)).collect()
    assert {r["component"] for r in line} == {1}
    huge = whiten(spark.createDataFrame([("a", 1, [3e38, 0.0], 1), ("a", 2, [-3e38, 1.0], 1)], VECTORS)).collect()
    assert {r["deviation"] for r in huge} == {(2 * (1 << 26)) ** 2 + 1024 ** 2}


def plain_clusters(kept: list[tuple[int, list[float]]]) -> dict:
    points = [(i, [int(Fraction(x) * 64 // 1) for x in v]) for i, v in kept]
    ranked = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in points)
    centres = [v for _, v in ranked[:16]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centres))
    for _ in range(3):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(d) // len(d) for d in zip(*members[k])] if k in members else c for k, c in enumerate(centres)]
    placed = [(i, *nearest(v)[::-1]) for i, v in points]
    inertia = {}
    for _, k, d in placed:
        inertia[k] = inertia.get(k, 0) + d
    digest = lambda k: hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(k)) for i, k, d in placed)


def test_clusters_equal_a_plain_version(spark):
    rows = vector_rows(64, 200)
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(4))
    assert sorted(map(tuple, found.collect())) == plain_clusters(usable(rows, 64))
    few = rows[:3] + rows[:1]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(few, VECTORS)).collect())) == plain_clusters(usable(few, 64))
    none = cluster_vectors(spark.createDataFrame(rows[-6:], VECTORS))
    assert none.count() == 0 and none.columns == found.columns


def plain_simhash(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [0, 3, 256])
def test_simhash_groups_equal_all_pairs(spark, crowd):
    rng = random.Random(9)
    words = [f"w{k}é" for k in range(300)]
    texts = [None, "", " \t\n", "One", "one", "ONE two", "x" * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([30, 400]))]
        for _ in range(12):  # copies that drift apart
            texts.append(rng.choice([" ", "\n", "\x0b"]).join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    rows = [(k * 7 % 1009, t, "x", 1) for k, t in enumerate(texts)] + [(None, "one", "x", 1)] + [(7, "", "x", 1)] * 2
    prints = [plain_simhash(r[1]) for r in rows]
    assert prints == [simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    expected = sorted((str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash_components(spark.createDataFrame(rows, "doc_id long, text string, print string, component int"), crowd)
    assert sorted((str(r[0]), r[1], r[2]) for r in found.collect()) == expected
    assert len(set(group)) < len(set(prints)) < len(rows)


def test_simhash_of_an_empty_table(spark):
    found = simhash_components(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0 and found.columns == ["doc_id", "fingerprint", "component_id"]
