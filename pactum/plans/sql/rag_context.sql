-- Per request with a question, its hits' cited excerpts in rank order.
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
         FROM ranked WHERE rank <= k),
blocks AS (
  SELECT h.request_id,
         string_agg(chr(10) || '[Source: ' || h.filename || ']' || chr(10) || substring(i.text, 1, 1000) || chr(10), ''
                    ORDER BY h.rank) AS context,
         count(*) AS n
  FROM hits h JOIN index_entries i USING (chunk_id) GROUP BY h.request_id
),
ctx AS (
  SELECT r.request_id, r.question, coalesce(b.context, '') AS context, CAST(coalesce(b.n, 0) AS INTEGER) AS n_sources
  FROM r LEFT JOIN blocks b USING (request_id) WHERE r.question IS NOT NULL
)
SELECT request_id, context, n_sources FROM ctx
