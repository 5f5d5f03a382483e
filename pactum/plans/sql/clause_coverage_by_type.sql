-- Questions and answered questions per (contract type, clause type).
WITH q AS (
  SELECT p.article_id, p.source_file, p.article_pos, p.title, p.para_pos, p.context, j AS qa_pos, p.qas[j + 1] AS qa
  FROM (SELECT article_id, source_file, article_pos, title, i AS para_pos, paragraphs[i + 1].context AS context,
               paragraphs[i + 1].qas AS qas
        FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles)) p,
       (SELECT unnest(range(len(p.qas))) AS j)
),
t AS (
  SELECT coalesce(list_filter(['Affiliate Agreement', 'Agency Agreement', 'Co-Branding Agreement', 'Collaboration Agreement', 'Consulting Agreement', 'Development Agreement', 'Distributor Agreement', 'Endorsement Agreement', 'Franchise Agreement', 'Hosting Agreement', 'IP Agreement', 'Joint Venture Agreement', 'License Agreement', 'Maintenance Agreement', 'Manufacturing Agreement', 'Marketing Agreement', 'Non-Compete Agreement', 'Outsourcing Agreement', 'Promotion Agreement', 'Reseller Agreement', 'Service Agreement', 'Sponsorship Agreement', 'Strategic Alliance Agreement', 'Supply Agreement', 'Transportation Agreement'], lambda t: contains(lower(title), lower(t)))[1], 'Unknown') AS contract_type,
         list_filter(['Governing Law', 'Termination For Convenience', 'Non-Compete', 'Change Of Control', 'Assignment', 'Indemnification', 'Limitation Of Liability', 'Intellectual Property Ownership'], lambda c: contains(lower(qa.question), lower(c)))[1] AS clause,
         CASE WHEN coalesce(len(qa.answers), 0) > 0 THEN 1 ELSE 0 END AS answered
  FROM q WHERE title IS NOT NULL
)
SELECT contract_type, clause, count(*) AS n_questions, sum(answered) AS n_answered,
       sum(answered) / count(*) AS answered_share
FROM t WHERE clause IS NOT NULL GROUP BY contract_type, clause
