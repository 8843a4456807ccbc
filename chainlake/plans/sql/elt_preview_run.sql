WITH heights AS (
  SELECT unnest(range(s, s + 10)) AS block_number FROM (SELECT min(start_block) AS s FROM backfill_requests)
),
replies AS (
  SELECT r.*,
    http_status = 200 AND jbody IS NOT NULL AND left(ltrim(jbody), 1) = '{'
      AND coalesce(json_type(json_extract(jbody, '$.error')), 'NULL') = 'NULL'
      AND coalesce(json_type(json_extract(jbody, '$.result')), 'NULL') <> 'NULL' AS ok
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM rpc_replies) r
  WHERE method = 'eth_getBlockByNumber' AND json_array_length(params) = 2
    AND json_extract(params, '$[1]')::VARCHAR = 'true'
),
fetched AS (
  SELECT json_extract_string(params, '$[0]') AS hex_height,
         nullif(json_extract_string(arg_max(jbody, requested_at), '$.result.hash'), '') AS hash
  FROM replies WHERE ok GROUP BY 1
)
SELECT h.block_number,
       CASE WHEN b.object_key IS NOT NULL THEN 'landed' WHEN f.hex_height IS NOT NULL THEN 'fetched' ELSE 'failed' END AS source,
       CASE WHEN b.object_key IS NOT NULL THEN nullif(json_extract_string(b.body, '$.hash'), '') ELSE f.hash END AS block_hash
FROM heights h
LEFT JOIN blk b ON b.object_key = printf('blocks/block_%010d.json', h.block_number)
LEFT JOIN fetched f ON f.hex_height = '0x' || format('{:x}', h.block_number)
