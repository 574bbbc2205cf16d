"""Fingerprints and vectors against brute force, on rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from denscan.llm import blocks, vector_search
from denscan.llm.embedding_duplicates import REACH, codebooks, filters_of, vector_duplicates
from denscan.llm.simhash import fingerprint, first_of_each, near_duplicates, near_pairs
from denscan.llm.vector_search import highest_products, quantized


def components(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def plain_fingerprint(text: str | None, size: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", "  \n", "One", "one", "A b", "a B c d", "a b c d", "é É words here and there", "x " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_near_pairs_against_all_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, n % 6)) for n in range(300)], np.uint64)
    prints = base[rng.integers(0, 40, 300)] ^ flips
    starts = np.array([0, 1, 130, 132, 300])
    found = {(int(a), int(b)) for one, other in near_pairs(prints, starts, radius) for a, b in zip(one, other)}
    group = np.searchsorted(starts, np.arange(300), "right")
    want = {
        (i, j)
        for i in range(300)
        for j in range(300)
        if i != j and group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius
    }
    assert found == want


def test_near_duplicates(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(50)]
    long = [" ".join(rng.choice(words, 400)) for _ in range(5)]
    texts = TEXTS + long + [t + " extra" for t in long] + [t.upper() for t in long] + [long[0]] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "y")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    links = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3}
    assert got == components(list(range(len(texts))), links)
    kept = {r.doc_id for r in first_of_each(docs, near_duplicates(docs)).collect()}
    assert kept == set(got.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def made_vectors(rng: np.random.Generator) -> list[tuple]:
    centres = rng.standard_normal((60, 16))
    rows = [centres[i % 60] * (1 + i % 3) + rng.standard_normal(16) * (0.02 * (i % 5)) for i in range(300)]
    made = [(i, [float(np.float32(x)) for x in v], None if i % 50 == 7 else i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    made += [(300 + i, v, 1) for i, v in enumerate(odd)]
    return made + [(400 + i, made[10][1], 0) for i in range(40)]


@pytest.mark.parametrize("rows", [4096, 8])
def test_vector_duplicates(spark, monkeypatch, rows):
    monkeypatch.setattr(blocks.compare_blocks, "__defaults__", (rows,))
    made = made_vectors(np.random.default_rng(2))
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in vector_duplicates(table, 0.98).collect()}
    usable = {
        i: (np.array(v) / np.linalg.norm(v), label)
        for i, v, label in made
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    }
    links = {(i, j) for i, (v, a) in usable.items() for j, (w, b) in usable.items() if i != j and a == b and v @ w >= 0.98}
    reach = components([row[0] for row in made], links)
    degree = {i: sum(a == i for a, _ in links) for i in reach}
    assert got == {i: (degree[i], low, i == low) for i, low in reach.items()}
    assert vector_duplicates(table.limit(0), 0.98).count() == 0


@pytest.mark.parametrize("codewords", [4, 30])
def test_listed_filters_equal_all_products(codewords):
    units = np.random.default_rng(codewords).standard_normal((200, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    low, high = codebooks(16, codewords)
    products = ((units[:, :8] @ low.T)[:, :, None] + (units[:, 8:] @ high.T)[:, None, :]).reshape(200, -1)
    near = products >= products.max(1, keepdims=True) - REACH * np.sqrt((1 - 0.98**2) / 16)
    row, where, home = filters_of(units, codewords, 0.98)
    assert sorted(zip(row, where)) == list(zip(*np.nonzero(near)))
    assert dict(zip(row[home], where[home])) == dict(enumerate(products.argmax(1))) and home.sum() == 200


@pytest.mark.parametrize("ring_rows", [2048, 3])
def test_highest_products(spark, monkeypatch, ring_rows):
    monkeypatch.setattr(vector_search, "RING_ROWS", ring_rows)
    monkeypatch.setattr(vector_search, "PIVOTS", 32 if ring_rows > 3 else 4)
    made = made_vectors(np.random.default_rng(3))
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int")
    whole = quantized(table, 256, "vec_id", "embedding")
    found = highest_products(whole, whole.where("id % 10 = 0"), 5).collect()
    vectors = {
        i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in made if v and None not in v and np.isfinite(v).all()
    }
    want = set()
    for q in (i for i in vectors if i % 10 == 0):
        best = sorted((-int(vectors[q] @ w), i) for i, w in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert highest_products(whole.limit(0), whole.limit(0), 5).count() == 0
    assert highest_products(whole.limit(3), whole.limit(1), 5).count() == 2
