-- Per corpus: articles, titles, paragraphs, questions, answered questions, loaded contracts and types.
WITH titled AS (
  SELECT DISTINCT split_part(source_file, '/', 1) AS corpus, title
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)
  WHERE title IS NOT NULL AND paragraphs[i + 1].context IS NOT NULL
),
tc AS (
  SELECT corpus, contract_type, count(*) AS n_contracts,
         contract_type <> 'Unknown' AND count(*) >= 5 AS kept
  FROM (SELECT corpus, coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown')
               AS contract_type FROM titled)
  GROUP BY corpus, contract_type
),
a AS (
  SELECT split_part(source_file, '/', 1) AS corpus, title,
         coalesce(len(paragraphs), 0) AS n_p,
         coalesce(list_sum(list_transform(paragraphs, lambda p: coalesce(len(p.qas), 0))), 0) AS n_q,
         coalesce(list_sum(list_transform(paragraphs, lambda p:
             coalesce(len(list_filter(p.qas, lambda q: coalesce(len(q.answers), 0) > 0)), 0))), 0) AS n_a
  FROM corpus_articles
),
s AS (SELECT corpus, count(*) AS n_articles, count(DISTINCT title) AS n_titles, sum(n_p) AS n_paragraphs,
             sum(n_q) AS n_questions, sum(n_a) AS n_answered FROM a GROUP BY corpus),
k AS (SELECT corpus, sum(n_contracts) AS n_contracts, count(*) AS n_types FROM tc WHERE kept GROUP BY corpus)
SELECT s.corpus, n_articles, n_titles, n_paragraphs, n_questions, n_answered,
       coalesce(k.n_contracts, 0) AS n_contracts, coalesce(k.n_types, 0) AS n_types
FROM s LEFT JOIN k USING (corpus)
