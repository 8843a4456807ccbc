WITH heights AS (
  SELECT DISTINCT unnest(range(start_block, end_block)) AS block_number
  FROM backfill_requests WHERE start_block < end_block
),
receipt_hashes AS (SELECT DISTINCT tx_hash FROM rc_f),
ends AS (
  SELECT nullif(json_extract_string(body, '$.to'), '') AS address FROM rc_f
  UNION SELECT nullif(json_extract_string(body, '$.from'), '') FROM rc_f
),
known AS (SELECT address FROM codes WHERE code IS NOT NULL)
SELECT 'block' AS entity, CAST(block_number AS VARCHAR) AS item FROM heights
WHERE printf('blocks/block_%010d.json', block_number) NOT IN (SELECT object_key FROM blk)
UNION
SELECT 'receipt', tx_hash FROM tx_t WHERE tx_hash IS NOT NULL AND tx_hash NOT IN (SELECT tx_hash FROM receipt_hashes)
UNION
SELECT 'code', address FROM ends WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM known)
