import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pactum.llm import near_duplicates as N
from pactum.llm.components import components
from pactum.llm.shingles import shingle_hashes, word_hashes


def _bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def _classes(rows):
    """Classes by comparing every two documents."""
    parent = {d: d for d, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    bags = [(d, _bag(t)) for d, t in rows]
    for i, (d, a) in enumerate(bags):
        for e, b in bags[:i]:
            if root(d) != root(e) and _similarity(a, b) >= 0.8:
                low, high = sorted((root(d), root(e)))
                parent[high] = low
    return {d: root(d) for d, _ in rows}


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def _edited(rng, text, share):
    return " ".join("edit" + str(rng.random()) if rng.random() < share else w for w in text.split())


def test_registers_estimate_weighted_similarity_without_bias():
    rng = random.Random(1)
    for repeats in (1, 3, 6):
        errors = []
        for _ in range(60):
            base = _text(rng, 12).split()
            words = [w for w in base for _ in range(rng.randint(1, repeats))] * 4
            a, b = " ".join(words), " ".join(words[:rng.randint(10, len(words))] + _text(rng, 9).split())
            regs = N.signatures(*shingle_hashes(*word_hashes(pa.array([a, b]))))
            errors.append((regs[0] == regs[1]).mean() - _similarity(_bag(a), _bag(b)))
        assert abs(np.mean(errors)) < 0.025


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    rows = [(i, _text(rng, rng.randint(1, 150))) for i in range(60)]
    for k in range(12):  # families whose members are often only linked through others
        text = _text(rng, rng.randint(60, 300))
        rows += [(1000 * (k + 1) + i, _edited(rng, text, rng.choice([0, 0.01, 0.02, 0.03]))) for i in range(25)]
    shared = _text(rng, 80)  # a long common passage makes no duplicates
    rows += [(20000 + i, f"{shared} {_text(rng, 60)}") for i in range(40)]
    rows += [(30000, "Only Three Words"), (30001, " only three  words"), (30002, None), (30003, ""), (30004, "x " * 30_000),
             (30005, "x " * 29_000), (30006, "x " * 9_000)]
    return rows


def test_classes_equal_those_of_all_comparisons(spark, corpus, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 7)
    df = spark.createDataFrame([(*r, "x", 1) for r in corpus], "doc_id long, text string, class_id string, node int")
    got = {r.doc_id: r.class_id for r in N.duplicate_classes(df).collect()}
    expected = _classes(corpus)
    assert got == expected
    kept = N.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_odd_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "one two"), (2, "ONE two"), (3, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, N.duplicate_classes(df).collect()), key=repr) == \
        sorted([(1, 1), (1, 1), (None, None), (2, 1), (3, 3), (None, None)], key=repr)
    assert sorted((r.doc_id for r in N.drop_near_duplicates(df).collect()), key=repr) == [1, 3, None, None]
    assert N.duplicate_classes(df.limit(0)).collect() == []


def test_a_repeated_id_does_not_join_its_texts(spark):
    rng = random.Random(9)
    a, b = _text(rng, 90), _text(rng, 90)
    rows = [(1, a), (5, a + " more"), (5, b), (6, b), (7, _text(rng, 20))]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, row_key int")
    assert sorted((r.doc_id, r.class_id) for r in N.duplicate_classes(df).collect()) == [(1, 1), (5, 1), (5, 5), (6, 5), (7, 7)]
    kept = N.drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([rows[0], rows[2], rows[4]])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 108)] + [(7, i) for i in range(40, 60)] + [(5, 5), (59, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 109)} | {i: 3 for i in [7, *range(40, 60)]}
