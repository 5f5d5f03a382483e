-- Articles equal in title and paragraphs to an earlier article by (source_file, article_pos).
WITH r AS (
  SELECT article_id, source_file, title,
         first_value(article_id) OVER w AS first_article_id,
         first_value(source_file) OVER w AS first_file,
         row_number() OVER w AS rn
  FROM corpus_articles WHERE title IS NOT NULL
  WINDOW w AS (PARTITION BY title, paragraphs ORDER BY source_file, article_pos)
)
SELECT article_id, first_article_id, title,
       split_part(source_file, '/', 1) <> split_part(first_file, '/', 1) AS cross_file
FROM r WHERE rn > 1
