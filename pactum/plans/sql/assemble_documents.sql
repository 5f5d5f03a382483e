-- Every title's contexts joined by newline in file order, across articles and files.
WITH paras AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)
)
SELECT title AS filename, string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text,
       count(DISTINCT article_id) AS n_articles, count(*) AS n_paragraphs
FROM paras WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY title
