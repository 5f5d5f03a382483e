-- The 20,000 terms of highest total count, numbered alphabetically, with smoothed idf.
WITH paras AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'main/'))
),
docs AS (
  SELECT title AS filename,
         string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text,
         coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type
  FROM paras WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY title
),
kept AS (
  SELECT contract_type FROM docs GROUP BY contract_type HAVING count(*) >= 5 AND contract_type <> 'Unknown'
),
contracts AS (SELECT filename, text, contract_type FROM docs WHERE contract_type IN (SELECT contract_type FROM kept)),
toks AS (SELECT filename, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM contracts),
terms AS (
  SELECT filename, unnest(t) AS term FROM toks
  UNION ALL
  SELECT filename, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM toks
),
tc AS (SELECT filename, term, count(*) AS tf FROM terms GROUP BY filename, term),
stats AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tc GROUP BY term),
top AS (SELECT * FROM stats ORDER BY total DESC, term LIMIT 20000),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, CAST(total AS BIGINT) AS total,
         CAST(df AS BIGINT) AS df, ln((1.0 + (SELECT count(*) FROM contracts)) / (1.0 + df)) + 1 AS idf
  FROM top
)
SELECT term, term_id, total, df, idf FROM vocab
