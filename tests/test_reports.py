"""Small hand-made tables with answers worked out by hand."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pactum.operators import  metrics, neural
from pactum.plans import log_jobs, search_jobs
from pactum.sources.corpus_json import read_corpus_json
from pactum.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


def _at(hour, second=0):
    return dt.datetime(2026, 1, 1, hour, 0, second, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    qa = lambda i, q: (i, q, None, [])
    rows = [(1, "main/a.json", 0, "ACME-SERVICES AGREEMENT", [("This is governed  by the laws of\nOhio.", [
        qa("q1", "Governing Law?"), qa("q2", "Governing Law again?"), qa("q3", "Anything else?")])]),
        (2, "main/a.json", 1, None, [("No title", [qa("q4", "Governing Law?")])])]
    spark.createDataFrame(rows, SCHEMAS["corpus_articles"]).write.parquet(f"{root}/corpus_articles.parquet")
    answers = [(1, "r", "m", "q1", " laws of\nOhio ", "ok", 5, _at(1)), (2, "r", "m", "q2", "GOVERNED by", "ok", 5, _at(1)),
               (3, "r", "m", "q3", "the law of Ohio", "ok", 5, _at(1)), (4, "r", "m", "q4", "not found", "ok", 5, _at(1)),
               (5, "s", "m", "q1", "Not Found.", "ok", 5, _at(1)), (6, "s", "m", "q2", None, "error", 5, _at(1))]
    spark.createDataFrame(answers, SCHEMAS["clause_predictions"]).write.parquet(f"{root}/clause_predictions.parquet")
    nan = float("nan")
    windows = [(1, "r", "a", 0, [None, " it", " is"], [0.0, nan, 3.0], [0.0, 1.0, 2.0]),
               (2, "r", "a", 1, [None, " so", " it"], [0.0, 3.0, 3.0], [0.0, 1.0, 2.0]),
               (2, "r", "a", 1, [None, " so", " it"], [0.0, 3.0, 3.0], [0.0, 1.0, 2.0]),
               (3, "r", "b", 0, [None, " x", " y"], [9.0, 1.0, 1.0], [9.0, 1.0, 1.0]),
               (4, "r", "c", 0, [None, " x", " y"], [0.0, 1.0, 2.0], [0.0, 2.0, 1.0]), (5, "r", "d", 0, [None, "x"], [nan, nan], [1.0, 1.0])]
    spark.createDataFrame(windows, "window_id long, run_id string, qa_id string, window_pos int, pieces array<string>, "
                          "start_scores array<float>, end_scores array<float>").write.parquet(f"{root}/reader_windows.parquet")
    return root


def test_clause_register_lists_each_contracts_quotes(spark, folder):
    got = {tuple(r) for r in log_jobs.contract_clause_register(spark, folder)
           .withColumn("quotes", F.concat_ws("|", "quotes")).collect()}
    title = "ACME-SERVICES AGREEMENT"
    assert got == {("r", "m", title, "Governing Law", "Unknown", 2, "GOVERNED by|laws of\nOhio"),
                   ("s", "m", title, "Governing Law", "Unknown", 1, "")}


def test_unsupported_quotes(spark, folder):
    got = {(r.qa_id, r.differs) for r in log_jobs.unsupported_quotes(spark, folder).collect()}
    assert got == {("q2", "form"), ("q3", "wording")}


def test_best_window_answers_each_question(spark, folder):
    got = {r.qa_id: (r.predicted, r.window_pos, r.score) for r in log_jobs.qa_window_predictions(spark, folder).collect()}
    none = ("NOT FOUND", None, None)
    assert got == {"a": ("is", 0, 5.0), "b": none, "c": none, "d": none}


def test_latency_by_hour(spark, tmp_path):
    vector = [1.0] + [0.0] * 3
    rows = [(1, "s", _at(1), _at(1, 2), "q", 1, vector), (2, "s", _at(1, 5), _at(1, 9), "q", None, vector),
            (2, "s", _at(1, 5), _at(1, 9), "q", None, vector), (3, "s", _at(2), _at(5), None, 1, None)]
    spark.createDataFrame(rows, SCHEMAS["rag_requests"]).write.parquet(f"{tmp_path}/rag_requests.parquet")
    chunks = [(f"c{i}", "f", "t", f"text {i} " * 60, [float(i == j) for j in range(4)], _at(0)) for i in range(4)]
    spark.createDataFrame(chunks, SCHEMAS["index_entries"]).write.parquet(f"{tmp_path}/index_entries.parquet")
    got = [tuple(r)[1:] for r in search_jobs.search_latency_by_hour(spark, str(tmp_path)).orderBy("asked_hour").collect()]
    assert got == [(2, 5, 3.0), (1, 0, 10800.0)]
    found = search_jobs.search_by_text(spark, str(tmp_path), k=2).collect()
    assert len(found) == 2 and all(r.text == f"text {r.chunk_id[1:]} " * 60 for r in found)


def test_scores_of_classifiers(spark):
    rows = [("r", "a", "a"), ("r", "a", "b"), ("r", "b", "b"), ("r", "c", "b")]
    df = spark.createDataFrame(rows, "run string, contract_type string, predicted string")
    assert metrics.accuracy(df, ["run"]).first().accuracy == 0.5
    assert metrics.macro_f1(df, ["run"]).first().macro_f1 == pytest.approx((2 / 3 + 1 / 2 + 0) / 3)
    report = {r.label: (r.f1, r.support) for r in metrics.classification_report(df, []).collect()}
    assert report["weighted avg"] == (pytest.approx((2 * 2 / 3 + 1 / 2) / 4), 4) and report["c"] == (0, 1)
    empty = {r.label: (r.f1, r.support) for r in metrics.classification_report(df.limit(0), []).collect()}
    assert empty == {"macro avg": (0.0, 0), "weighted avg": (0.0, 0)}


def test_reader_gets_every_subword():
    class Pairs:
        def encode(self, texts):
            return [[1, 2] if len(t) > 2 else [3] for t in texts]

    assert neural._subwords(Pairs(), "one is it", [0, 4, 7], [3, 6, 9]) == ([1, 2, 3, 3], [0, 0, 4, 7], [3, 3, 6, 9])


def test_corpus_files_keep_their_folder_and_ids(spark, tmp_path):
    os.makedirs(tmp_path / "main")
    (tmp_path / "main" / "a b.json").write_text(
        '{"data": [{"title": "T", "paragraphs": [{"context": "c\\r\\n", "qas": [{"id": "q1", "question": "Q"}]}]}, {"title": "U"}]}')
    rows = read_corpus_json(spark, str(tmp_path)).orderBy("article_pos").collect()
    assert [(r.source_file, r.article_pos, r.title) for r in rows] == [("main/a b.json", 0, "T"), ("main/a b.json", 1, "U")]
    assert rows[0].paragraphs[0].context == "c\r\n" and rows[0].paragraphs[0].qas[0].qa_id == "q1"


def test_a_second_index_build_adds_nothing(spark, sf001):
    first = search_jobs.build_search_index(spark, sf001).count()
    assert first > read_table(spark, sf001, "index_entries").count()
    assert search_jobs.build_search_index(spark, sf001).count() == first
