import math
import random
import re
from collections import Counter

from pactum.llm import ranking as R


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(docs, items, k=20):
    """The ranking from every document's score."""
    held = [(d, Counter(_terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text) if t in counts)
            scored += [(-score, d is not None, d)] if score else []
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return out


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    # Small enough for several passes, many shards and deep splits.
    for name, value in {"TERMS_PER_PASS": 12, "SHARD_POSTINGS": 150, "SHORT": 2, "STEP": 3}.items():
        monkeypatch.setattr(R, name, value)
    rng = random.Random(5)
    words = [a + b for a in ("Über", "x", "Ab", "9", "文") for b in ("", "1", "q", "é", "ZZ")]
    text = lambda n: "".join(rng.choice(words[:rng.choice([3, 25])]) + rng.choice([" ", "-", "\n", "_'", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30]))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(900, None), (901, ""), (902, "?! "), (None, docs[8][1]), (5, docs[9][1]), (903, text(5000))]
    items = [(i, text(n)) for i, n in enumerate([1, 2, 4, 8, 20, 40])] + [(50, None), (51, "--"), (52, "nowhere"), (53, docs[7][1])]
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(3)
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in R.rank_documents(df, bench).orderBy("item_id", "rank").collect()]
    assert got == _ranked(docs, items)
    assert R.rank_documents(df.limit(0), bench).collect() == R.rank_documents(df, bench.limit(0)).collect() == []
