-- Reliability of each extraction run and model.
WITH a AS (SELECT DISTINCT * FROM clause_predictions),
q AS (SELECT run_id, model, qa_id, count(*) AS attempts, count(*) FILTER (WHERE status <> 'ok') AS failed,
             count(*) FILTER (WHERE status = 'ok' AND predicted IS NULL) AS null_replies,
             count(*) FILTER (WHERE status = 'ok') AS n_ok
      FROM a GROUP BY run_id, model, qa_id)
SELECT run_id, model, count(*) AS n_questions, sum(attempts) AS n_attempts, sum(failed) AS n_failed,
       count(*) FILTER (WHERE attempts > 1) AS n_retried, sum(null_replies) AS n_null_replies,
       count(*) FILTER (WHERE n_ok = 0) AS n_unresolved
FROM q GROUP BY run_id, model
