WITH docs AS (
  SELECT 'block' AS kind, object_key, landed_at, body FROM block_docs
  UNION ALL SELECT 'receipt', object_key, landed_at, body FROM receipt_docs
  UNION ALL SELECT 'code', object_key, landed_at, body FROM code_docs
)
SELECT kind, object_key, max(landed_at) AS landed_at, count(DISTINCT landed_at) AS versions,
       arg_max(length(body), landed_at)::BIGINT AS body_length
FROM docs GROUP BY 1, 2
