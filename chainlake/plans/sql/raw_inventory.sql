WITH docs AS (
  SELECT 'block' AS kind, object_key, landed_at FROM block_docs
  UNION ALL SELECT 'receipt', object_key, landed_at FROM receipt_docs
  UNION ALL SELECT 'code', object_key, landed_at FROM code_docs
),
totals AS (
  SELECT kind, count(DISTINCT object_key) AS object_keys, count(*) AS landings,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM docs GROUP BY 1
),
usable_codes AS (
  SELECT object_key FROM code_f WHERE code IS NOT NULL
),
broken AS (
  SELECT 'block' AS kind, count(*) FILTER (WHERE object_key NOT IN (SELECT object_key FROM blk)) AS broken FROM blk_cur
  UNION ALL
  SELECT 'receipt', count(*) FILTER (WHERE object_key NOT IN (SELECT object_key FROM rc)) FROM rc_cur
  UNION ALL
  SELECT 'code', count(*) FILTER (WHERE object_key NOT IN (SELECT object_key FROM usable_codes)) FROM code_cur
)
SELECT t.kind, t.object_keys, t.landings, b.broken, t.first_landed, t.last_landed
FROM totals t JOIN broken b ON t.kind = b.kind
