-- Held-out contracts sharing a title or an exact text with a training contract.
WITH paras_main AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'main/'))
),
docs_main AS (
  SELECT title AS filename, string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text,
         coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type
  FROM paras_main WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY title
),
main AS (
  SELECT * FROM docs_main WHERE contract_type IN (
    SELECT contract_type FROM docs_main GROUP BY contract_type HAVING count(*) >= 5 AND contract_type <> 'Unknown')
),
paras_heldout AS (
  SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'heldout/'))
),
docs_heldout AS (
  SELECT title AS filename, string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text,
         coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type
  FROM paras_heldout WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY title
),
heldout AS (
  SELECT * FROM docs_heldout WHERE contract_type IN (
    SELECT contract_type FROM docs_heldout GROUP BY contract_type HAVING count(*) >= 5 AND contract_type <> 'Unknown')
),
bytext AS (SELECT h.filename, min(m.filename) AS text_train FROM heldout h JOIN main m ON h.text = m.text GROUP BY h.filename),
bytitle AS (SELECT h.filename FROM heldout h WHERE h.filename IN (SELECT filename FROM main))
SELECT h.filename, coalesce(t.text_train, h.filename) AS train_filename,
       h.filename IN (SELECT filename FROM bytitle) AS same_title, t.text_train IS NOT NULL AS same_text
FROM heldout h LEFT JOIN bytext t USING (filename)
WHERE t.text_train IS NOT NULL OR h.filename IN (SELECT filename FROM bytitle)
