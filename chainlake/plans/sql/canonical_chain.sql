WITH RECURSIVE
landings AS (
  SELECT landed_at, body FROM block_docs
  WHERE CASE WHEN json_valid(body) THEN
          json_type(body::JSON) = 'OBJECT'
          AND nullif(json_extract_string(body, '$.hash'), '') IS NOT NULL
          AND regexp_full_match(coalesce(json_extract_string(body, '$.number'), ''), '0[xX][0-9a-fA-F]+')
        ELSE false END
),
v AS (
  SELECT nullif(json_extract_string(body, '$.hash'), '') AS hash,
         min(try_cast(json_extract_string(body, '$.number') AS BIGINT)) AS number,
         arg_max(nullif(json_extract_string(body, '$.parentHash'), ''), landed_at) AS parent,
         max(landed_at) AS landed
  FROM landings GROUP BY 1
  HAVING min(try_cast(json_extract_string(body, '$.number') AS BIGINT)) IS NOT NULL
),
last_landed AS (
  SELECT number, arg_max(hash, (landed, hash)) AS hash FROM v GROUP BY number
),
steps AS (
  SELECT number, lead(number) OVER (ORDER BY number DESC) AS below FROM (SELECT DISTINCT number FROM v)
),
walk(n, canon) AS (
  SELECT number, hash FROM last_landed WHERE number = (SELECT max(number) FROM v)
  UNION ALL
  SELECT s.below,
         CASE WHEN s.below = w.n - 1 AND w.canon IS NOT NULL
              THEN (SELECT x.hash FROM v x WHERE x.number = s.below
                      AND x.hash = (SELECT y.parent FROM v y WHERE y.hash = w.canon))
              ELSE (SELECT l.hash FROM last_landed l WHERE l.number = s.below) END
  FROM walk w JOIN steps s ON s.number = w.n
  WHERE s.below IS NOT NULL
)
SELECT v.hash AS block_hash, v.number AS block_number, coalesce(v.hash = w.canon, false) AS canonical,
       w.canon AS canonical_hash
FROM v LEFT JOIN walk w ON v.number = w.n
