import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from pactum.llm import quality as Q
from pactum.sources.tables import read_table


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(0)
    starts = np.array([0, 4, 4, 5, 8])
    scores, links = rng.normal(size=8), rng.normal(size=(2, 2))
    good, pairs = Q.marginals(scores, links, starts)
    expected, expected_pairs = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(starts, starts[1:]):
        total = 0
        one, two = np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            w = np.exp(sum(s * (y - 0.5) for s, y in zip(scores[a:b], labels)) + sum(links[p] for p in zip(labels, labels[1:])))
            total += w
            one += w * np.array(labels)
            for p in zip(labels, labels[1:]):
                two[p] += w
        expected[a:b] = one / total
        expected_pairs += two / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_lines_are_counted_in_any_slice():
    texts = pa.array(["skip", "Ab 1.\n\n  \nÉé!! é é\n", None, "", "\n", "x"]).slice(1)
    counts, starts = Q.line_counts(texts)
    assert starts.tolist() == [0, 2, 2, 2, 2, 3]
    assert counts[0, [Q._UPPER, Q._LOWER, Q._DIGIT, Q._STOP]].tolist() == [1, 1, 1, 1]
    assert counts[1, [Q._LOWER, Q._SYMBOL, Q._REPEATED]].tolist() == [4, 2, 1]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    model = Q.train_quality_model(docs, labels)
    rows = Q.score_documents(docs, model).join(labels.where(Q.held_out("doc_id")), "doc_id").toPandas()
    kept = rows.score >= Q.MIN_SCORE
    assert len(rows) > 500
    assert kept[rows.quality == 1].mean() > 0.99 and kept[rows.quality == 0].mean() < 0.1


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "Plain text, as it should be.", 3), (2, "word " * 200_000, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = Q.train_quality_model(df, spark.createDataFrame([], "doc_id long, quality int"))
    scores = Q.score_documents(df, model).collect()
    assert [r.doc_id for r in scores] == [1, 2, None, 2] and all(0 <= r.score <= 1 for r in scores)
    kept = Q.drop_low_quality(df, model)
    assert kept.columns == df.columns and kept.count() == 4
    assert Q.score_documents(df.limit(0), model).collect() == []
