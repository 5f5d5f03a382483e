-- Format breaks of articles and questions.
WITH q AS (
  SELECT p.article_id, p.source_file, p.article_pos, p.title, p.para_pos, p.context, j AS qa_pos, p.qas[j + 1] AS qa
  FROM (SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context,
               paragraphs[i + 1].qas AS qas
        FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)) p,
       (SELECT unnest(range(len(p.qas))) AS j)
),
art AS (
  SELECT article_id, NULL::VARCHAR AS qa_id, 'null_title' AS problem FROM corpus_articles WHERE title IS NULL
  UNION ALL
  SELECT article_id, NULL, 'no_paragraphs' FROM corpus_articles WHERE coalesce(len(paragraphs), 0) = 0
  UNION ALL
  SELECT article_id, NULL, 'null_context' FROM corpus_articles
  WHERE len(list_filter(paragraphs, lambda p: p.context IS NULL)) > 0
),
qs AS (
  SELECT article_id, qa.qa_id, 'null_question' AS problem FROM q WHERE qa.question IS NULL
  UNION ALL
  SELECT article_id, qa.qa_id, 'impossible_with_answers' FROM q
  WHERE coalesce(qa.is_impossible, false) AND coalesce(len(qa.answers), 0) > 0
  UNION ALL
  SELECT article_id, qa.qa_id, 'answer_mismatch' FROM q
  WHERE context IS NOT NULL AND len(list_filter(qa.answers, lambda a: a.text IS NULL OR a.answer_start IS NULL
        OR a.answer_start < 0 OR substring(context, a.answer_start + 1, length(a.text)) <> a.text)) > 0
)
SELECT DISTINCT article_id, qa_id, problem FROM (SELECT * FROM art UNION ALL SELECT * FROM qs)
