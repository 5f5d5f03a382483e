-- Requests received more than an hour after they were asked.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rag_requests)
SELECT request_id, asked_at, received_at, (epoch_us(received_at) - epoch_us(asked_at)) / 1e6 AS delay_seconds
FROM r WHERE (epoch_us(received_at) - epoch_us(asked_at)) / 1e6 > 3600
