import numpy as np
import pytest
from pyspark.sql import functions as F
from pactum.plans import search_jobs
from pactum.session import run_dir

EXACT = ["search_requests", "hits_per_contract_type", "rag_context", "index_staleness"]


def test_answers_keep_sources_in_rank_order(spark, sf001):
    ans = search_jobs.answer_requests_with_sources(spark, sf001)
    hits = search_jobs.search_requests(spark, sf001)
    expect = {}
    for r in hits.collect():
        expect.setdefault(r.request_id, []).append((r.rank, r.filename))
    rows = ans.collect()
    assert len(rows) == search_jobs.rag_context(spark, sf001).count()
    for r in rows:
        assert r.sources == [f for _, f in sorted(expect.get(r.request_id, []))]
        assert r.error is None


def _clustered(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(v) for v in r] for r in np.repeat(rng.normal(size=(60, 4)), 5, axis=0).astype(np.float32)]
    index = spark.createDataFrame([(f"c{i:03d}", "f", "t", v) for i, v in enumerate(vectors)],
                                  "chunk_id string, filename string, contract_type string, embedding array<float>")
    requests = spark.createDataFrame([(i, 7, vectors[i % 4]) for i in range(400)] + [(400, 7, None)],
                                     "request_id long, n_results int, query_embedding array<float>")
    return np.array(vectors), index, requests


def _copies(monkeypatch, module):
    """How many rows each meeting of two tables in ``module`` keeps in memory, over all blocks."""
    counts, meet = [], module.meet
    monkeypatch.setattr(module, "meet", lambda held, *rest: counts.append(held.count()) or meet(held, *rest))
    return counts


def test_stored_excerpts_take_little_more_room_than_those_of_one_request(spark, monkeypatch, tmp_path, sf001):
    monkeypatch.setattr(search_jobs, "run_dir", lambda _, job: str(tmp_path / job))
    asked = spark.range(2000).select(F.col("id").alias("request_id"), F.lit("q").alias("question"), F.lit(1).alias("n_sources"),
                                     F.array(F.lit("f")).alias("sources"),
                                     # Texts made up for the test, each too long for its copies to lie within 64 KB.
                                     F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.md5((i + F.col("id") % 2).cast("string"))), " ").alias("context"))
    monkeypatch.setattr(search_jobs, "_contexts", lambda *_: asked.coalesce(1))
    assert search_jobs.answer_requests_with_sources(spark, sf001).count() == 2000
    assert sum(f.stat().st_size for f in (tmp_path / "request_contexts").glob("*.parquet")) < 5_000_000
