-- Hits, requests reached and first-ranked hits per contract type of the exact search.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rag_requests),
q AS (SELECT request_id, coalesce(n_results, 5) AS k, query_embedding AS q FROM r
      WHERE coalesce(n_results, 5) > 0 AND query_embedding IS NOT NULL
        AND len(query_embedding) = (SELECT max(len(embedding)) FROM index_entries)),
d AS (SELECT q.request_id, q.k, i.chunk_id, i.filename, i.contract_type,
             list_sum(list_transform(range(1, len(q.q) + 1),
                 lambda j: (CAST(q.q[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))
                         * (CAST(q.q[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE)))) AS distance
      FROM q, index_entries i),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, chunk_id) AS rank FROM d),
hits AS (SELECT request_id, CAST(rank AS INTEGER) AS rank, chunk_id, filename, contract_type, distance
         FROM ranked WHERE rank <= k)
SELECT contract_type, count(*) AS n_hits, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE rank = 1) AS n_top1
FROM hits GROUP BY contract_type
