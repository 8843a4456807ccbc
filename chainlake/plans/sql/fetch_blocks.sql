WITH heights AS (
  SELECT DISTINCT unnest(range(start_block, end_block)) AS block_number
  FROM backfill_requests WHERE start_block < end_block
),
pending AS (
  SELECT block_number FROM heights
  WHERE printf('blocks/block_%010d.json', block_number) NOT IN (SELECT object_key FROM blk)
),
calls AS (
  SELECT r.*,
    http_status = 200 AND jbody IS NOT NULL AND left(ltrim(jbody), 1) = '{'
      AND coalesce(json_type(json_extract(jbody, '$.error')), 'NULL') = 'NULL'
      AND coalesce(json_type(json_extract(jbody, '$.result')), 'NULL') <> 'NULL' AS ok
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM rpc_replies) r
  WHERE method = 'eth_getBlockByNumber' AND json_array_length(params) = 2
    AND json_extract(params, '$[1]')::VARCHAR = 'true'
)
SELECT p.block_number,
  CASE WHEN bool_or(c.ok) THEN 'fetched' ELSE 'failed' END AS outcome,
  count(c.call_id) AS attempts,
  nullif(json_extract_string(arg_max(c.jbody, c.requested_at) FILTER (WHERE c.ok), '$.result.hash'), '') AS block_hash
FROM pending p
LEFT JOIN calls c ON json_extract_string(c.params, '$[0]') = '0x' || format('{:x}', p.block_number)
GROUP BY p.block_number
