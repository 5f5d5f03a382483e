-- One chosen attempt per (run, model, question): latest ok, else latest of any status.
WITH attempts AS (SELECT DISTINCT * FROM clause_predictions),
latest AS (
  SELECT run_id, model, qa_id,
         arg_max(prediction_id, (status = 'ok', created_at, prediction_id)) AS prediction_id,
         arg_max(predicted, (status = 'ok', created_at, prediction_id)) AS predicted,
         arg_max(status, (status = 'ok', created_at, prediction_id)) AS status,
         arg_max(created_at, (status = 'ok', created_at, prediction_id)) AS created_at,
         count(DISTINCT prediction_id) AS attempts
  FROM attempts GROUP BY run_id, model, qa_id
)
SELECT run_id, model, qa_id, prediction_id, predicted, status, created_at, attempts FROM latest
