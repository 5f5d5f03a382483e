import random
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa

from pactum.llm import decontamination as D


def _bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _best(words, item):
    """The best similarity of an item with any window of its length."""
    n = min(len(item), len(words))
    if len(item) < 5:
        return float(any(words[i:i + len(item)] == item for i in range(len(words))))
    if n < 5:
        return 0.0
    return max(D.bag_similarity(_bag(item), _bag(words[i:i + n])) for i in range(len(words) - n + 1))


def test_leaks_equal_those_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(D, "WORDS_PER_PASS", 150)
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdef", k=rng.randint(1, 6))) for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate([4, 5, 9, 20, 20, 33, 60, 60, 2])]
    docs = [(i, words(rng.randint(0, 90))) for i in range(30)]
    for i, item in items * 3:
        text = list(item)
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.choice([0, -1, rng.randrange(len(text))])] = "edited"
        docs.append((100 + len(docs), words(rng.randint(0, 40)) + text[rng.choice([0, 0, 2]):] + words(rng.randint(0, 40))))
    docs.append((900, items[5][1] + ["then"] + items[3][1]))
    expected = {(d, i) for d, text in docs for i, item in items if text and _best(text, item) >= 0.8}
    rows = [(d, " ".join(t).upper(), "x") for d, t in docs] + [(1000, None, "x"), (None, " ".join(items[6][1]), "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t), 0) for i, t in items] + [(50, None, 0), (51, "", 0)], "item_id long, text string, doc_id int")
    got = D.benchmark_leaks(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(None, 6)}
    exact = next(r for r in got if (r.doc_id, r.item_id) == (900, 3))
    assert (exact.similarity, exact.start_word, exact.n_words) == (1.0, 34, 20)
    clean = D.drop_contaminated(df, bench)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in expected} - {None}
    assert D.benchmark_leaks(df, bench.limit(0)).collect() == D.benchmark_leaks(df.limit(0), bench).collect() == []


def test_leaks_just_above_the_threshold(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    items = [(i, words(60)) for i in range(400)]
    # Six changed words at an edge leave 50 of 56 shingles: a similarity of 0.806. Seven leave 0.778.
    docs = [(i, words(30) + item[:60 - 6 - i % 2] + words(30)) for i, item in items]
    got = D.benchmark_leaks(*(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{key} long, text string")
                              for key, rows in (("doc_id", docs), ("item_id", items)))).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(0, 400, 2)}


def test_a_long_text_is_searched_in_pieces(monkeypatch):
    rng = random.Random(6)
    item = " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(60))
    index = D.BenchmarkIndex(pd.DataFrame({"item_id": [1], "text": [item]}))
    sizes = []
    votes = D._votes
    monkeypatch.setattr(D, "_votes", lambda keys: sizes.append(len(keys)) or votes(keys))
    # Each copy lacks a word, so that none ends the search; the last one is whole.
    text = " ".join([item.rpartition(" ")[0]] * 5000 + [item])
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "row_key": [1], "text": [text]})
    found = [r for b in D._search(SimpleNamespace(value=index))(iter([batch])) for r in b.to_pylist()]
    assert [(r["similarity"], r["start_word"]) for r in found] == [(1.0, 5000 * 59)]
    assert max(sizes) <= D.PIECE + 2 * 60 and sum(sizes) >= 5000 * 59
