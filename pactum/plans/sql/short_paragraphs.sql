-- Paragraphs of at most 8000 code points.
SELECT article_id, CAST(i AS INTEGER) AS para_pos, CAST(length(paragraphs[i + 1].context) AS INTEGER) AS n_chars
FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)
WHERE paragraphs[i + 1].context IS NOT NULL AND length(paragraphs[i + 1].context) <= 8000
