-- Exact latency count and exact nearest-rank median and 95th percentile per model.
WITH a AS (SELECT DISTINCT ON (prediction_id) * FROM clause_predictions WHERE latency_ms IS NOT NULL)
SELECT model, count(*) AS n, CAST(quantile_disc(latency_ms, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(latency_ms, 0.95) AS INTEGER) AS p95
FROM a GROUP BY model
