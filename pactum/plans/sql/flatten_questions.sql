-- One row per question of every paragraph, with its answers as two lists.
WITH q AS (
  SELECT p.article_id, p.source_file, p.article_pos, p.title, p.para_pos, p.context, j AS qa_pos, p.qas[j + 1] AS qa
  FROM (SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context,
               paragraphs[i + 1].qas AS qas
        FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)) p,
       (SELECT unnest(range(len(p.qas))) AS j)
)
SELECT article_id, source_file, article_pos, CAST(para_pos AS INTEGER) AS para_pos, CAST(qa_pos AS INTEGER) AS qa_pos,
       qa.qa_id, title, qa.question, qa.is_impossible,
       coalesce(list_transform(qa.answers, lambda a: a.text), []::VARCHAR[]) AS answer_texts,
       coalesce(list_transform(qa.answers, lambda a: a.answer_start), []::INTEGER[]) AS answer_starts
FROM q
