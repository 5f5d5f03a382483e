-- Accuracy of the two extractors side by side per run and clause, and over all clauses.
WITH attempts AS (SELECT DISTINCT * FROM clause_predictions),
latest AS (
  SELECT run_id, model, qa_id,
         arg_max(prediction_id, (status = 'ok', created_at, prediction_id)) AS prediction_id,
         arg_max(predicted, (status = 'ok', created_at, prediction_id)) AS predicted,
         arg_max(status, (status = 'ok', created_at, prediction_id)) AS status,
         arg_max(created_at, (status = 'ok', created_at, prediction_id)) AS created_at,
         count(DISTINCT prediction_id) AS attempts
  FROM attempts GROUP BY run_id, model, qa_id
),
q AS (
  SELECT a.source_file, a.article_pos, i AS para_pos, j AS qa_pos, a.paragraphs[i + 1].qas[j + 1] AS qa
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles) a,
       (SELECT unnest(range(len(a.paragraphs[i + 1].qas))) AS j)
),
tagged AS (
  SELECT qa.qa_id AS qa_id, source_file, article_pos, para_pos, qa_pos,
         list_filter(['Governing Law', 'Termination For Convenience', 'Non-Compete', 'Change Of Control', 'Assignment', 'Indemnification', 'Limitation Of Liability', 'Intellectual Property Ownership'], lambda c: contains(lower(qa.question), lower(c)))[1] AS clause,
         CASE WHEN coalesce(len(qa.answers), 0) > 0 THEN qa.answers[1].text ELSE 'NOT FOUND' END AS gold
  FROM q
),
firstq AS (
  SELECT qa_id, arg_min(clause, (source_file, article_pos, para_pos, qa_pos)) AS clause,
         arg_min(gold, (source_file, article_pos, para_pos, qa_pos)) AS gold
  FROM tagged WHERE clause IS NOT NULL AND qa_id IS NOT NULL GROUP BY qa_id
),
judged AS (
  SELECT l.run_id, l.model, l.qa_id, f.clause, f.gold, coalesce(l.predicted, '') AS predicted,
         CASE WHEN f.gold IS NULL THEN NULL
              WHEN f.gold = 'NOT FOUND' THEN contains(upper(coalesce(l.predicted, '')), 'NOT FOUND')
              ELSE contains(coalesce(l.predicted, ''), regexp_replace(f.gold, '^[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
                   OR contains(f.gold, regexp_replace(coalesce(l.predicted, ''), '^[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
         END AS correct
  FROM latest l JOIN firstq f USING (qa_id) WHERE l.status = 'ok'
),
j AS (SELECT * FROM judged WHERE correct IS NOT NULL AND model IN ('span-reader-base', 'chat-extractor-small')),
g AS (SELECT run_id, clause, model, correct FROM j UNION ALL SELECT run_id, 'ALL', model, correct FROM j)
SELECT run_id, clause,
       avg(CASE WHEN model = 'span-reader-base' THEN CAST(correct AS DOUBLE) END) AS span_reader_accuracy,
       avg(CASE WHEN model = 'chat-extractor-small' THEN CAST(correct AS DOUBLE) END) AS chat_extractor_accuracy
FROM g GROUP BY run_id, clause
