WITH replies AS (
  SELECT r.*,
    http_status = 200 AND jbody IS NOT NULL AND left(ltrim(jbody), 1) = '{'
      AND coalesce(json_type(json_extract(jbody, '$.error')), 'NULL') = 'NULL'
      AND coalesce(json_type(json_extract(jbody, '$.result')), 'NULL') <> 'NULL' AS ok
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM rpc_replies) r
),
fetched_receipts AS (
  SELECT jbody AS body FROM replies WHERE method = 'eth_getTransactionReceipt' AND ok
),
addresses AS (
  SELECT nullif(json_extract_string(body, '$.to'), '') AS address FROM rc_f
  UNION SELECT nullif(json_extract_string(body, '$.from'), '') FROM rc_f
  UNION SELECT nullif(json_extract_string(body, '$.result.to'), '') FROM fetched_receipts
  UNION SELECT nullif(json_extract_string(body, '$.result.from'), '') FROM fetched_receipts
),
pending AS (
  SELECT address FROM addresses
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM codes WHERE code IS NOT NULL)
),
calls AS (
  SELECT *, ok AND json_type(json_extract(jbody, '$.result')) = 'VARCHAR' AS good
  FROM replies
  WHERE method = 'eth_getCode' AND json_array_length(params) = 2 AND json_extract_string(params, '$[1]') = 'latest'
),
agg AS (
  SELECT p.address, bool_or(coalesce(c.good, false)) AS fetched, count(c.call_id) AS attempts,
         length(json_extract_string(arg_max(c.jbody, c.requested_at) FILTER (WHERE c.good), '$.result'))::BIGINT AS code_length
  FROM pending p LEFT JOIN calls c ON json_extract_string(c.params, '$[0]') = p.address
  GROUP BY p.address
)
SELECT address, CASE WHEN fetched THEN 'fetched' ELSE 'failed' END AS outcome, attempts,
       CASE WHEN fetched THEN code_length END AS code_length,
       CASE WHEN fetched THEN code_length > 2 END AS is_contract
FROM agg
