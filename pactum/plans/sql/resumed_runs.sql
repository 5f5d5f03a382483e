-- Runs that logged an epoch twice, the repeated epochs and when the run resumed.
WITH r AS (SELECT DISTINCT * FROM training_log),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, metric ORDER BY logged_at, log_id) AS rn FROM r),
later AS (SELECT run_id, list_sort(list_distinct(list(epoch))) AS repeated_epochs, min(logged_at) AS resumed_at
          FROM k WHERE rn > 1 GROUP BY run_id),
runs AS (SELECT run_id, max(model) AS model, max(epoch) AS last_epoch FROM r GROUP BY run_id)
SELECT l.run_id, runs.model, l.repeated_epochs, runs.last_epoch, l.resumed_at FROM later l JOIN runs USING (run_id)
