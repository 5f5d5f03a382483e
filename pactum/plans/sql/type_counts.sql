-- Contracts per type in each corpus, and whether the loader keeps the type there.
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
)
SELECT corpus, contract_type, n_contracts, kept FROM tc
