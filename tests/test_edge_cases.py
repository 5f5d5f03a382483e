import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pactum.functions.text import normalise_ws, strip_ws, words
from pactum.operators import corpus, predictions, qa
from pactum.plans import corpus_jobs, extraction_jobs, search_jobs
from pactum.session import run_dir
from pactum.sources.tables import SCHEMAS


def test_unicode_white_space(spark):
    # Made-up text mixing no-break, ideographic, line-separator and control white space.
    text = " a　b c\x1cd\x85e\tf​g "
    r = spark.createDataFrame([(text,)], "t string").select(
        words("t").alias("w"), strip_ws("t").alias("s"), normalise_ws(F.lit("  Gov  LAW ")).alias("n")).first()
    assert r.w == ["a", "b", "c", "d", "e", "f​g"]
    assert r.s == text.strip()
    assert r.n == "gov law"


@pytest.mark.parametrize("gold, predicted, strict, correct", [
    ("NOT FOUND", "Clause not found.", False, True), ("NOT FOUND", "", False, False),
    ("laws of Delaware", "the laws of Delaware apply", False, True),
    ("laws of Delaware", "\nDelaware\t", False, True), ("laws of Delaware", "delaware", False, False),
    ("laws of Delaware", "NOT FOUND", False, False), ("laws of Delaware", "", False, True),
    ("laws of Delaware", "", True, False), (None, "x", False, None)])
def test_judge_rule(spark, gold, predicted, strict, correct):
    df = spark.createDataFrame([(gold, predicted)], "g string, p string")
    assert df.select(predictions.is_correct(F.col("g"), F.col("p"), strict).alias("c")).first().c == correct


@pytest.mark.parametrize("title, expected", [
    ("X-SPONSORSHIP AGREEMENT", "IP Agreement"), ("X-SERVICES AGREEMENT", "Unknown"),
    ("X-supply and distributor agreement", "Distributor Agreement"), ("X-co-branding agreement", "Co-Branding Agreement"),
    ("X-Joint  Venture Agreement", "Unknown")])
def test_contract_type_rule(spark, title, expected):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(corpus.contract_type_of("t").alias("c")).first().c == expected


def test_clause_rule(spark):
    qs = ["Anti-Assignment", "Ip Ownership Assignment", "Cap On Liability", "governing law ", None]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    assert [r.c for r in df.select(corpus.clause_of("q").alias("c")).collect()] == \
        ["Assignment", "Assignment", None, "Governing Law", None]


def _loader_articles(spark):
    # Made-up articles: shared titles, an empty article, classes of exactly 4 and 5, a two-type title.
    rows = []
    aid = 0

    def add(title, contexts, file="main/a.json"):
        nonlocal aid
        rows.append((aid, file, aid, title, [(c, []) for c in contexts] if contexts is not None else None))
        aid += 1

    for i in range(5):
        add(f"T{i}-LICENSE AGREEMENT", [f"lic {i}"])
    for i in range(4):
        add(f"S{i}-Supply Agreement", [f"sup {i}"])
    add("T0-LICENSE AGREEMENT", ["second part"])
    add("EMPTY-LICENSE AGREEMENT", None)
    add(None, ["untitled"])
    add("H-LICENSE AGREEMENT", ["held"], "heldout/b.json")
    schema = ("article_id long, source_file string, article_pos int, title string, "
              "paragraphs array<struct<context:string, qas:array<struct<qa_id:string, question:string, "
              "is_impossible:boolean, answers:array<struct<text:string, answer_start:int>>>>>>")
    return spark.createDataFrame(rows, schema)


def test_loader_edge_cases(spark):
    got = {r.filename: (r.text, r.contract_type) for r in corpus.load_contracts(_loader_articles(spark)).collect()}
    assert set(got) == {f"T{i}-LICENSE AGREEMENT" for i in range(5)}
    assert got["T0-LICENSE AGREEMENT"][0] == "lic 0\nsecond part"
    assert corpus.load_contracts(_loader_articles(spark), min_count=4).where("contract_type = 'Supply Agreement'").count() == 4


def test_decode_spans_rules(spark):
    base = dict(question="q1 q2", context="aa bb cc dd", q=2, q_begins=[0, 3], q_ends=[2, 5],
                c_begins=[3, 6], c_ends=[5, 8])

    def logits(pos, n=8):
        return [1.0 if i == pos else 0.0 for i in range(n)]
    rows = [dict(base, id=1, start_logits=logits(0), end_logits=logits(0)),
            dict(base, id=2, start_logits=logits(6), end_logits=logits(5)),
            dict(base, id=3, start_logits=logits(5), end_logits=logits(6)),
            dict(base, id=4, start_logits=logits(2), end_logits=logits(5))]
    df = spark.createDataFrame(rows)
    got = {r.id: r.answer for r in qa.decode_spans(df).collect()}
    assert got == {1: "NOT FOUND", 2: "NOT FOUND", 3: "bb cc", 4: "q2 bb"}


class FailingChat:
    """Chat backend that fails on one prompt and returns null on another (made up for the test)."""

    def __call__(self):
        return self

    def complete(self, messages, temperature, max_tokens):
        text = messages[-1]["content"]
        if "boom" in text:
            raise TimeoutError("no reply")
        if "empty" in text:
            return None
        return "ok"


def _judged(gold, predicted):
    """The substring rule in plain Python."""
    if gold == "NOT FOUND":
        return "NOT FOUND" in predicted.upper()
    return gold.strip() in predicted or predicted.strip() in gold


def test_encoder_labels_held_out_contracts(spark):
    rows = [(f"{corpus_} {i} {kind} Agreement", f"{corpus_}/a.json", f"this {kind} text")
            for corpus_ in ("main", "heldout") for kind in ("Supply", "License") for i in range(5)]
    data_dir = run_dir(spark, "encoder-test")
    spark.createDataFrame([(i, source, i, title, [(text, [])]) for i, (title, source, text) in enumerate(rows)],
                          SCHEMAS["corpus_articles"]).write.parquet(f"{data_dir}/corpus_articles.parquet")
    got = extraction_jobs.classify_with_model(spark, data_dir).collect()
    assert len(got) == 10 and all(r.predicted_type == r.contract_type for r in got)
    heads = extraction_jobs.tokenize_heads(spark, data_dir).collect()
    assert len(heads) == 10 and all(len(r.input_ids) == 512 for r in heads)


@pytest.mark.parametrize("job", [search_jobs.chat_completions, extraction_jobs.decode_spans])
def test_all_articles_are_asked_about(spark, sf001, job):
    key = ["article_id", "para_pos", "qa_pos"]
    pairs = corpus_jobs.evaluation_pairs(corpus_jobs.articles(spark, sf001), max_articles=None).select(*key).collect()
    assert len(pairs) > corpus_jobs.select_evaluation_pairs(spark, sf001).count()
    assert sorted(job(spark, sf001).select(*key).collect()) == sorted(pairs)


def test_word_boundary_option(spark):
    df = spark.createDataFrame([("X-SPONSORSHIP AGREEMENT",), ("X-IP Agreement",)], "t string")
    got = [r.c for r in df.select(corpus.contract_type_of("t", word_boundary=True).alias("c")).collect()]
    assert got == ["Sponsorship Agreement", "IP Agreement"]


def test_corpus_json_round_trip(spark, tmp_path):
    import json

    from pactum.sources.corpus_json import read_corpus_json
    # A made-up two-article corpus file in the nested question-answer layout.
    doc = {"data": [
        {"title": "ACME-SUPPLY AGREEMENT", "paragraphs": [{
            "context": "This agreement is governed by the laws of Delaware.",
            "qas": [{"id": "a", "question": "Highlight the parts related to Governing Law",
                     "is_impossible": False, "answers": [{"text": "the laws of Delaware", "answer_start": 30}]},
                    {"id": "b", "question": "Highlight the parts related to Non-Compete", "answers": []}]}]},
        {"title": "EMPTY", "paragraphs": []}]}
    path = tmp_path / "corpus.json"
    path.write_text(json.dumps(doc))
    arts = read_corpus_json(spark, str(path)).orderBy("article_pos").collect()
    assert [a.article_pos for a in arts] == [0, 1]
    assert arts[0].title == "ACME-SUPPLY AGREEMENT" and arts[1].paragraphs == []
    qs = corpus.questions(read_corpus_json(spark, str(path))).orderBy("qa_pos").collect()
    assert [q.qa_id for q in qs] == ["a", "b"] and qs[1].is_impossible is None
    assert qs[0].answers[0].answer_start == 30
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.json").write_text("\n".join(json.dumps(a) for a in doc["data"]))
    by_line = read_corpus_json(spark, str(lines), one_article_per_line=True).orderBy("article_pos").collect()
    assert [a.title for a in by_line] == ["ACME-SUPPLY AGREEMENT", "EMPTY"]


class WordOffsets:
    """Tokenizer backend reporting white-space token offsets."""

    def __call__(self):
        return self

    def offsets(self, texts):
        return [qa.token_offsets_of(t) for t in texts]


def test_windows_take_a_tokenizer(spark):
    df = spark.createDataFrame([(1, 0, 0, "q", "aa bb cc dd", ["bb cc"], [3])],
                               "article_id long, para_pos int, qa_pos int, question string, context string, "
                               "answer_texts array<string>, answer_starts array<int>")
    a = qa.qa_windows(df, max_length=7, stride=1).collect()
    b = qa.qa_windows(df, max_length=7, stride=1, tokenizer=WordOffsets()).collect()
    assert a == b
