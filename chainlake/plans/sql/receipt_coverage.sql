WITH tx AS (
  SELECT CASE WHEN regexp_full_match(t.number_t, '0[xX][0-9a-fA-F]+') THEN try_cast(t.number_t AS BIGINT) END AS block_number,
         t.tx_hash,
         CASE WHEN regexp_full_match(t.index_t, '0[xX][0-9a-fA-F]+') THEN try_cast(t.index_t AS BIGINT) END AS idx
  FROM tx_t t
),
have AS (SELECT DISTINCT tx_hash FROM rc_f)
SELECT block_number, count(*) AS transaction_count,
       count(h.tx_hash) AS receipts_present,
       count(*) - count(h.tx_hash) AS receipts_missing,
       min(idx) FILTER (WHERE h.tx_hash IS NULL) AS first_missing_index
FROM tx LEFT JOIN have h ON tx.tx_hash = h.tx_hash
GROUP BY 1 HAVING count(*) > count(h.tx_hash)
