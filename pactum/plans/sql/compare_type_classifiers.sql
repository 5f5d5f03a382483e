-- Accuracy and macro F1 per classifier on the contracts all models of the run scored.
WITH paras AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'heldout/'))
),
docs AS (
  SELECT DISTINCT title AS filename,
         coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type
  FROM paras WHERE title IS NOT NULL AND context IS NOT NULL
),
truth AS (SELECT * FROM docs WHERE contract_type IN (
  SELECT contract_type FROM docs GROUP BY contract_type HAVING count(*) >= 5 AND contract_type <> 'Unknown')),
lt AS (
  SELECT p.run_id, p.model, p.filename, t.contract_type,
         coalesce(arg_max(p.predicted_type, (p.scored_at, p.prediction_id)), 'Unknown') AS predicted
  FROM type_predictions p JOIN truth t USING (filename) GROUP BY p.run_id, p.model, p.filename, t.contract_type
),
latest AS (SELECT *, predicted = contract_type AS correct FROM lt),
nm AS (SELECT run_id, count(DISTINCT model) AS n_models FROM latest GROUP BY run_id),
cf AS (SELECT run_id, filename FROM latest GROUP BY run_id, filename
       HAVING count(*) = (SELECT n_models FROM nm WHERE nm.run_id = latest.run_id)),
rows AS (SELECT l.* FROM latest l JOIN cf USING (run_id, filename)),
bt AS (SELECT run_id, model, contract_type AS label, count(*) AS support,
              sum(CAST(correct AS BIGINT)) AS tp FROM rows GROUP BY ALL),
bp AS (SELECT run_id, model, predicted AS label, count(*) AS n_pred FROM rows GROUP BY ALL),
sc AS (
  SELECT coalesce(bt.run_id, bp.run_id) AS run_id, coalesce(bt.model, bp.model) AS model,
         coalesce(bt.label, bp.label) AS label,
         CASE WHEN coalesce(n_pred, 0) = 0 THEN 0.0 ELSE coalesce(tp, 0) / n_pred END AS precision,
         CASE WHEN coalesce(support, 0) = 0 THEN 0.0 ELSE coalesce(tp, 0) / support END AS recall,
         2.0 * coalesce(tp, 0) / (coalesce(support, 0) + coalesce(n_pred, 0)) AS f1,
         coalesce(support, 0) AS support
  FROM bt FULL OUTER JOIN bp ON bt.run_id = bp.run_id AND bt.model = bp.model AND bt.label = bp.label
),
f AS (SELECT run_id, model, avg(f1) AS macro_f1 FROM sc GROUP BY run_id, model)
SELECT r.run_id, r.model, count(*) AS n, avg(CAST(correct AS DOUBLE)) AS accuracy, max(f.macro_f1) AS macro_f1
FROM rows r JOIN f USING (run_id, model) GROUP BY r.run_id, r.model
