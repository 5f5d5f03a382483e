-- Row weight n / (k * n_c) for the loaded contracts.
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
c AS (SELECT contract_type, count(*) AS n_c FROM contracts GROUP BY contract_type)
SELECT filename, contract_type,
       (SELECT count(*) FROM contracts) / ((SELECT count(*) FROM c) * n_c) AS weight
FROM contracts JOIN c USING (contract_type)
