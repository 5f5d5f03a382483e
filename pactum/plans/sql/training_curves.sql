-- Final value of each metric per run and epoch, with the step of the epoch's latest row.
WITH fv AS (
  SELECT run_id, model, epoch, metric,
         arg_max(CASE WHEN isnan(value) THEN NULL ELSE value END, (logged_at, log_id)) AS value
  FROM training_log GROUP BY ALL
),
st AS (SELECT run_id, epoch, arg_max(step, (logged_at, log_id)) AS step FROM training_log GROUP BY run_id, epoch)
SELECT st.run_id, st.epoch, st.step,
       max(value) FILTER (WHERE metric = 'loss') AS loss,
       max(value) FILTER (WHERE metric = 'eval_loss') AS eval_loss,
       max(value) FILTER (WHERE metric = 'eval_accuracy') AS eval_accuracy,
       max(value) FILTER (WHERE metric = 'eval_macro_f1') AS eval_macro_f1
FROM st LEFT JOIN fv ON st.run_id = fv.run_id AND st.epoch = fv.epoch
GROUP BY st.run_id, st.epoch, st.step
