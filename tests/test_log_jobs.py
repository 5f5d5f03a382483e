import pytest

from pactum.plans import log_jobs
from tests.oracle import duckdb_rows, reference_sql

EXACT = [
    "latest_clause_predictions", "judge_clause_predictions", "extraction_accuracy", "extraction_accuracy_by_clause",
    "compare_clause_extractors", "missed_pairs_by_model", "extractor_run_health", "latest_type_predictions",
    "type_accuracy", "type_macro_f1", "type_report", "type_confusion", "compare_type_classifiers",
    "best_checkpoint", "training_curves", "resumed_runs", "hot_questions", "late_requests",
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_distinct_questions_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.asked_day: (r.n_requests, r.distinct_questions)
           for r in log_jobs.approx_distinct_questions(spark, data_dir).collect()}
    _, rows = duckdb_rows(reference_sql("exact_daily_distinct_questions"), data_dir)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - d) <= 0.05 * d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.model: r for r in log_jobs.approx_latency_quantiles(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        "SELECT model, list_sort(list(latency_ms)) FROM (SELECT DISTINCT ON (prediction_id) * FROM "
        "clause_predictions WHERE latency_ms IS NOT NULL) GROUP BY model", data_dir)
    assert set(got) == {r[0] for r in rows}
    for model, lat in rows:
        n = len(lat)
        assert got[model].n == n
        for q, v in ((0.5, got[model].p50), (0.95, got[model].p95)):
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01
