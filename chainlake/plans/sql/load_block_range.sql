WITH heights AS (
  SELECT DISTINCT unnest(range(start_block, end_block)) AS block_number
  FROM backfill_requests WHERE start_block < end_block
),
replies AS (
  SELECT r.*,
    http_status = 200 AND jbody IS NOT NULL AND left(ltrim(jbody), 1) = '{'
      AND coalesce(json_type(json_extract(jbody, '$.error')), 'NULL') = 'NULL'
      AND coalesce(json_type(json_extract(jbody, '$.result')), 'NULL') <> 'NULL' AS ok
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM rpc_replies) r
),
landed AS (
  SELECT h.block_number, b.body AS doc FROM heights h
  JOIN blk b ON b.object_key = printf('blocks/block_%010d.json', h.block_number)
),
fetched AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(params, '$[0]'), '0[xX][0-9a-fA-F]+')
              THEN try_cast(json_extract_string(params, '$[0]') AS BIGINT) END AS block_number,
         arg_max(json_extract(jbody, '$.result')::VARCHAR, requested_at) AS doc
  FROM replies WHERE method = 'eth_getBlockByNumber' AND ok GROUP BY 1
),
state AS (
  SELECT h.block_number,
         CASE WHEN l.doc IS NOT NULL THEN 'landed' WHEN f.doc IS NOT NULL THEN 'fetched' ELSE 'missing' END AS block_state,
         coalesce(l.doc, f.doc) AS doc
  FROM heights h LEFT JOIN landed l ON h.block_number = l.block_number
  LEFT JOIN fetched f ON h.block_number = f.block_number
),
receipts_ok AS (
  SELECT tx_hash FROM rc_f
  UNION SELECT json_extract_string(params, '$[0]') FROM replies WHERE method = 'eth_getTransactionReceipt' AND ok
),
tx AS (
  SELECT s.block_number, nullif(json_extract_string(t.j, '$.hash'), '') AS tx_hash
  FROM state s, unnest(json_extract(s.doc, '$.transactions[*]')) AS t(j)
),
missing AS (
  SELECT block_number, count(*) AS m FROM tx WHERE tx_hash NOT IN (SELECT tx_hash FROM receipts_ok WHERE tx_hash IS NOT NULL)
  GROUP BY 1
)
SELECT s.block_number, s.block_state,
       CASE WHEN s.block_state <> 'missing' THEN coalesce(json_array_length(s.doc, '$.transactions'), 0) END::BIGINT AS transaction_count,
       CASE WHEN s.block_state <> 'missing' THEN coalesce(m.m, 0) END::BIGINT AS receipts_missing
FROM state s LEFT JOIN missing m ON s.block_number = m.block_number
