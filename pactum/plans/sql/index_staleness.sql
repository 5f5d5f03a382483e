-- Stored chunks gone from or changed in the current chunks, and current chunks not stored.
WITH paras AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'main/'))
),
docs AS (
  SELECT title AS filename, string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text,
         coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type
  FROM paras WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY title
),
contracts AS (SELECT * FROM docs WHERE contract_type IN (
  SELECT contract_type FROM docs GROUP BY contract_type HAVING count(*) >= 5 AND contract_type <> 'Unknown')),
w AS (SELECT filename, contract_type, regexp_extract_all(text, '[^\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+') AS words FROM contracts),
s AS (SELECT filename, contract_type, words, unnest(generate_series(0, len(words) - 1, 450)) AS start
      FROM w WHERE len(words) > 0),
c AS (SELECT filename || '_chunk_' || CAST(start AS VARCHAR) AS chunk_id, filename, contract_type,
             array_to_string(words[start + 1 : start + 500], ' ') AS text FROM s),
cur AS (SELECT * FROM c WHERE length(text) >= 50)
SELECT coalesce(i.chunk_id, cur.chunk_id) AS chunk_id, coalesce(i.filename, cur.filename) AS filename,
       CASE WHEN cur.chunk_id IS NULL THEN 'gone' WHEN i.chunk_id IS NULL THEN 'missing' ELSE 'changed' END AS status
FROM index_entries i FULL OUTER JOIN cur ON i.chunk_id = cur.chunk_id
WHERE cur.chunk_id IS NULL OR i.chunk_id IS NULL
   OR i.text <> cur.text OR i.filename <> cur.filename OR i.contract_type <> cur.contract_type
