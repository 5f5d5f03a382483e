-- Best epoch per run: highest final eval_macro_f1 for the type encoder, else lowest eval_loss.
WITH fv AS (
  SELECT run_id, model, epoch, metric,
         arg_max(CASE WHEN isnan(value) THEN NULL ELSE value END, (logged_at, log_id)) AS value
  FROM training_log GROUP BY ALL
),
c AS (SELECT * FROM fv WHERE value IS NOT NULL
      AND metric = CASE WHEN model = 'type-encoder' THEN 'eval_macro_f1' ELSE 'eval_loss' END)
SELECT run_id, model,
       arg_max(epoch, (CASE WHEN model = 'type-encoder' THEN value ELSE -value END, -epoch)) AS best_epoch,
       arg_max(value, (CASE WHEN model = 'type-encoder' THEN value ELSE -value END, -epoch)) AS best_value
FROM c GROUP BY run_id, model
