-- Questions tagged with the first clause type their text names.
WITH q AS (
  SELECT p.article_id, p.source_file, p.article_pos, p.title, p.para_pos, p.context, j AS qa_pos, p.qas[j + 1] AS qa
  FROM (SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context,
               paragraphs[i + 1].qas AS qas
        FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)) p,
       (SELECT unnest(range(len(p.qas))) AS j)
),
t AS (SELECT *, list_filter(['Governing Law', 'Termination For Convenience', 'Non-Compete', 'Change Of Control', 'Assignment', 'Indemnification', 'Limitation Of Liability', 'Intellectual Property Ownership'], lambda c: contains(lower(qa.question), lower(c)))[1] AS clause FROM q)
SELECT article_id, CAST(para_pos AS INTEGER) AS para_pos, CAST(qa_pos AS INTEGER) AS qa_pos, qa.qa_id,
       qa.question, clause
FROM t WHERE clause IS NOT NULL
