WITH heights AS (
  SELECT unnest(range(start_block, end_block)) AS block_number, request_id
  FROM backfill_requests WHERE start_block < end_block
)
SELECT h.block_number, min(h.request_id) AS first_request_id
FROM heights h
WHERE printf('blocks/block_%010d.json', h.block_number) NOT IN (SELECT object_key FROM blk)
GROUP BY 1
