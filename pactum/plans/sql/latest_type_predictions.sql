-- Latest prediction per classifier and held-out contract, with its truth.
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
latest AS (SELECT *, predicted = contract_type AS correct FROM lt)
SELECT run_id, model, filename, contract_type, predicted, correct FROM latest
