-- The 20 most asked normalised questions with request and session counts.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rag_requests),
n AS (SELECT *, regexp_replace(regexp_replace(lower(question), '[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), '^[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS norm FROM r)
SELECT norm, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions, min(asked_at) AS first_asked_at,
       count(*) / (SELECT count(*) FROM r) AS share
FROM n WHERE norm IS NOT NULL AND norm <> '' GROUP BY norm ORDER BY n_requests DESC, norm LIMIT 20
