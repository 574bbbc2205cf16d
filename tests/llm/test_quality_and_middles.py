"""Quality rules, rearranged texts and hard negatives against direct computation, on rows made up here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from denscan.llm import fill_in_middle, hard_negatives, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the of and to in a is that it was on are with be this from house river table green walk under light stone".split()
GERMAN = "der die und in zu den von mit ist auf ein nicht haus fluss tisch grün gehen unter licht stein baum dach".split()
ODD = [None, "", " \n\n", "one", "a\nb\na\n \nb", "<P> is a mark", "no end\nof line", "\n" * 30_000 + "x", "a b c " * 20_000, "日本 é\n𝒳 y\n$1 \\2"]


def texts():
    rng = np.random.default_rng(3)
    clean = [" ".join(rng.choice(words, 200)) for words in (ENGLISH, GERMAN) for _ in range(30)]
    symbols = [" ".join(w + "&%" for w in rng.choice(ENGLISH, 200)) for _ in range(3)]
    lists = [" | ".join("".join(rng.choice(list("abcdefgh"), 7)) for _ in range(200)) for _ in range(3)]
    return clean, symbols + lists


@pytest.fixture(scope="module")
def docs(spark):
    clean, junk = texts()
    rows = [(i, t, "en" if i < 30 else "de", "mine", 1) for i, t in enumerate(clean)]
    rows += [(100 + i, t, "en", "mine", 2) for i, t in enumerate(junk)] + [(200 + i, t, None, "mine", 3) for i, t in enumerate(ODD)]
    rows += rows[:2] + [(None, "a null key", "en", None, None), (300, junk[0], "xx", None, None)]
    # The last two columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n long").repartition(3).cache()


def plain_counts(text):
    words = WORD.findall(text or "")
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(docs):
    rated = quality_rules.rate_quality(docs).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert len(rated) == docs.count()
    for r in rated:
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert counts == plain_counts(text[r.doc_id])
        assert r.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        if r.doc_id is not None and r.doc_id < 100:
            assert r.kept
        elif r.doc_id is None or r.doc_id < 300:
            assert not r.kept
        else:  # its language has no reference
            assert r.kept


def jensen_shannon(p, q):
    middle = (p + q) / 2
    return np.sqrt(sum(np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (p, q)) / 2)


def test_distances_equal_the_definition(docs):
    reference = quality_rules.Reference((0.5, 0.2, 0.1, 0.1, 0.1, 0.0, 0.0), {"the": 0.3, "of": 0.1, "absent": 0.05})
    measured = quality_rules.measure(docs.where("doc_id < 120"))
    rows = measured.withColumns({"c": quality_rules.class_distance(reference), "w": quality_rules.word_distance(reference)}).collect()
    for r in rows:
        assert r.c == pytest.approx(jensen_shannon(np.array(r.classes) / sum(r.classes), np.array(reference.classes)), abs=1e-9)
        found = {c.word: c.n / r.n_words for c in r.common}
        names = sorted({*found, *reference.words})
        p, q = (np.array([shares.get(name, 0.0) for name in names]) for shares in (found, reference.words))
        assert r.w == pytest.approx(jensen_shannon(np.append(p, 1 - p.sum()), np.append(q, 1 - q.sum())), abs=1e-7)


def test_quality_of_an_empty_table(docs):
    assert quality_rules.rate_quality(docs.limit(0)).collect() == []


def test_middles_match_plain_cuts(docs):
    cut = fill_in_middle.fill_in_middle(docs, seed=5, percent=80, suffix_first_percent=30)
    rows = cut.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        whole = text[r.doc_id]
        lines = re.findall(r"[^\n]*\n|[^\n]+", whole)
        digest = hashlib.sha256(f"5:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        assert r.n == len(lines) and r.back == whole
        if not whole or "<P>" in whole or h[2] % 100 >= 80:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", whole, None, None)
            continue
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        forms = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.form == ("spm" if h[3] % 100 < 30 else "psm") and r.output == forms[r.form]


def test_middles_of_words_with_other_marks(spark):
    docs = spark.createDataFrame([(i, "one two  three\nfour ") for i in range(20)], "doc_id long, text string")
    marks = ("$1(", "\\S", "[M]+")
    cut = fill_in_middle.fill_in_middle(docs, unit=r"\S*+\s|\S++", marks=marks)
    back = fill_in_middle.restored(F.col("output"), F.col("form"), marks)
    assert {tuple(r) for r in cut.select("n", back).collect()} == {(5, "one two  three\nfour ")}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def plain_negatives(ids, labels, vectors, anchors):
    rows = set()
    for a in anchors:
        scores = [int(s) for s in vectors @ vectors[a]]  # 100 times a score may not fit 64 bits
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            rows |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[j]), int(scores[p]), int(scores[j])) for k, j in enumerate(near)}
    return rows


@pytest.mark.parametrize("length, largest", [(5, 4), (70, 300), (16, 2**28)])
def test_hard_negatives(spark, length, largest):
    rng = np.random.default_rng(length)
    centre = rng.integers(-largest, largest + 1, (6, length))
    vectors = centre[rng.integers(0, 6, 400)] + rng.integers(-largest // 2, largest // 2 + 1, (400, length))
    vectors[7], vectors[20:40] = 0, vectors[20]  # no direction; copies with equal scores
    labels = rng.integers(0, 4, 400)
    labels[9] = 99  # an anchor without positives
    rows = [(i, int(label), vector.tolist(), 0.5) for i, (label, vector) in enumerate(zip(labels, vectors))]
    table = spark.createDataFrame([*rows, (1000, None, vectors[0].tolist(), 0.5)], "id long, label int, vector array<long>, score double")
    got = hard_negatives.hard_negatives(table, table.where("id % 10 = 0 or id in (7, 9)"))
    want = plain_negatives(np.arange(400), labels, vectors, [i for i in range(400) if i % 10 == 0 or i in (7, 9)])
    assert {tuple(r) for r in got.collect()} == want
    assert hard_negatives.hard_negatives(table.limit(0), table).collect() == []


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 48)) + 0.3
    turn = hard_negatives.rotation(48)
    codes = hard_negatives.encode(vectors, turn)
    for query in vectors[:20]:
        _, low, high = hard_negatives.intervals(query @ turn, codes)
        scores = vectors @ query
        assert (low <= scores).all() and (scores <= high).all()
        assert (high - low).mean() < 1.5 * np.linalg.norm(query) * np.linalg.norm(vectors, axis=1).mean()
