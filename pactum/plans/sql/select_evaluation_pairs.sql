-- Tagged questions of the first 20 main articles whose context has at most 8000 code points.
WITH first20 AS (
  SELECT * FROM corpus_articles WHERE starts_with(source_file, 'main/') ORDER BY source_file, article_pos LIMIT 20
),
p AS (SELECT article_id, i AS para_pos, paragraphs[i + 1].context AS context, paragraphs[i + 1].qas AS qas
      FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM first20)),
q AS (SELECT article_id, para_pos, context, j AS qa_pos, qas[j + 1] AS qa
      FROM p, (SELECT unnest(range(len(p.qas))) AS j)
      WHERE context IS NOT NULL AND length(context) <= 8000),
t AS (SELECT *, list_filter(['Governing Law', 'Termination For Convenience', 'Non-Compete', 'Change Of Control', 'Assignment', 'Indemnification', 'Limitation Of Liability', 'Intellectual Property Ownership'], lambda c: contains(lower(qa.question), lower(c)))[1] AS clause FROM q)
SELECT article_id, CAST(para_pos AS INTEGER) AS para_pos, CAST(qa_pos AS INTEGER) AS qa_pos, qa.qa_id, qa.question,
       context, clause,
       CASE WHEN coalesce(len(qa.answers), 0) > 0 THEN qa.answers[1].text ELSE 'NOT FOUND' END AS gold
FROM t WHERE clause IS NOT NULL
