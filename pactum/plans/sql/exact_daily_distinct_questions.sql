-- Exact requests and distinct normalised questions per UTC day.
WITH n AS (SELECT *, regexp_replace(regexp_replace(lower(question), '[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), '^[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS norm
           FROM rag_requests)
SELECT CAST(asked_at AS DATE) AS asked_day, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT norm) AS distinct_questions
FROM n WHERE norm IS NOT NULL AND norm <> '' GROUP BY ALL
