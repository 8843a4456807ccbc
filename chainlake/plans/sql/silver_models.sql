-- Silver models over the raw document tables, in DuckDB SQL.
-- A list of common table expressions: a reference statement appends its own
-- expressions and final SELECT after these.  Hex quantities are decoded with
-- DuckDB's own 0x casts, so this text shares no decoding logic with the Spark code.
WITH
blk_cur AS (
  SELECT object_key, landed_at, body FROM block_docs
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC) = 1
),
blk AS (
  SELECT object_key, landed_at, body FROM blk_cur
  WHERE CASE WHEN json_valid(body) THEN
          json_type(body::JSON) = 'OBJECT'
          AND nullif(json_extract_string(body, '$.hash'), '') IS NOT NULL
          AND regexp_full_match(coalesce(json_extract_string(body, '$.number'), ''), '0[xX][0-9a-fA-F]+')
        ELSE false END
),
blk_f AS (
  SELECT object_key, body,
    nullif(json_extract_string(body, '$.hash'), '') AS hash_t,
    nullif(json_extract_string(body, '$.parentHash'), '') AS parent_t,
    nullif(json_extract_string(body, '$.number'), '') AS number_t,
    nullif(json_extract_string(body, '$.timestamp'), '') AS ts_t,
    nullif(json_extract_string(body, '$.miner'), '') AS miner_t,
    nullif(json_extract_string(body, '$.gasLimit'), '') AS gas_limit_t,
    nullif(json_extract_string(body, '$.gasUsed'), '') AS gas_used_t,
    nullif(json_extract_string(body, '$.baseFeePerGas'), '') AS base_fee_t,
    nullif(json_extract_string(body, '$.size'), '') AS size_t,
    nullif(json_extract_string(body, '$.difficulty'), '') AS difficulty_t
  FROM blk
),
blk_d AS (
  SELECT *,
    CASE WHEN regexp_full_match(number_t, '0[xX][0-9a-fA-F]+') THEN try_cast(number_t AS BIGINT) END AS number_v,
    CASE WHEN regexp_full_match(ts_t, '0[xX][0-9a-fA-F]+') THEN try_cast(ts_t AS BIGINT) END AS ts_v,
    CASE WHEN regexp_full_match(gas_limit_t, '0[xX][0-9a-fA-F]+') THEN try_cast(gas_limit_t AS BIGINT) END AS gas_limit_v,
    CASE WHEN regexp_full_match(gas_used_t, '0[xX][0-9a-fA-F]+') THEN try_cast(gas_used_t AS BIGINT) END AS gas_used_v,
    CASE WHEN regexp_full_match(base_fee_t, '0[xX][0-9a-fA-F]+') THEN try_cast(base_fee_t AS BIGINT) END AS base_fee_v,
    CASE WHEN regexp_full_match(size_t, '0[xX][0-9a-fA-F]+') THEN try_cast(size_t AS BIGINT) END AS size_v,
    CASE WHEN regexp_full_match(difficulty_t, '0[xX][0-9a-fA-F]+') THEN try_cast(difficulty_t AS BIGINT) END AS difficulty_v
  FROM blk_f
),
fct_blocks AS (
  SELECT hash_t AS block_hash, parent_t AS parent_hash, number_v AS block_number,
         make_timestamp(ts_v * 1000000) AS block_timestamp, miner_t AS miner
  FROM blk_d WHERE number_v IS NOT NULL
),
dim_block_details AS (
  SELECT hash_t AS block_hash, gas_limit_v AS gas_limit, gas_used_v AS gas_used,
         base_fee_v AS base_fee_per_gas, size_v AS size, difficulty_v AS difficulty
  FROM blk_d
),
tx_t AS (
  SELECT b.ts_t, b.number_t,
    nullif(json_extract_string(t.j, '$.hash'), '') AS tx_hash,
    nullif(json_extract_string(t.j, '$.blockHash'), '') AS block_hash,
    nullif(json_extract_string(t.j, '$.from'), '') AS from_address,
    nullif(json_extract_string(t.j, '$.to'), '') AS to_address,
    nullif(json_extract_string(t.j, '$.value'), '') AS value_t,
    nullif(json_extract_string(t.j, '$.gasPrice'), '') AS gas_price_t,
    nullif(json_extract_string(t.j, '$.transactionIndex'), '') AS index_t,
    nullif(json_extract_string(t.j, '$.type'), '') AS tx_type
  FROM blk_d b, unnest(json_extract(b.body, '$.transactions[*]')) AS t(j)
),
rc_cur AS (
  SELECT object_key, landed_at, body FROM receipt_docs
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC) = 1
),
rc AS (
  SELECT object_key, body FROM rc_cur
  WHERE CASE WHEN json_valid(body) THEN
          json_type(body::JSON) = 'OBJECT'
          AND nullif(json_extract_string(body, '$.transactionHash'), '') IS NOT NULL
        ELSE false END
),
rc_f AS (
  SELECT body,
    nullif(json_extract_string(body, '$.transactionHash'), '') AS tx_hash,
    nullif(json_extract_string(body, '$.status'), '') AS status_t,
    nullif(json_extract_string(body, '$.contractAddress'), '') AS contract_address,
    nullif(json_extract_string(body, '$.cumulativeGasUsed'), '') AS cumulative_t,
    nullif(json_extract_string(body, '$.effectiveGasPrice'), '') AS effective_t,
    nullif(json_extract_string(body, '$.gasUsed'), '') AS gas_used_t
  FROM rc
),
dim_transaction_receipts AS (
  SELECT tx_hash, regexp_replace(status_t, '^0[xX]', '') AS status, contract_address,
    CASE WHEN regexp_full_match(cumulative_t, '0[xX][0-9a-fA-F]+') THEN try_cast(cumulative_t AS BIGINT) END AS cumulative_gas_used,
    CASE WHEN regexp_full_match(effective_t, '0[xX][0-9a-fA-F]+') THEN try_cast(effective_t AS BIGINT) END AS effective_gas_price
  FROM rc_f
),
receipt_gas AS (
  SELECT tx_hash,
    CASE WHEN regexp_full_match(gas_used_t, '0[xX][0-9a-fA-F]+') THEN try_cast(gas_used_t AS BIGINT) END AS gas_used
  FROM rc_f
),
fct_transactions AS (
  SELECT t.tx_hash, t.block_hash, t.from_address, t.to_address,
    CASE WHEN regexp_full_match(t.value_t, '0[xX][0-9a-fA-F]+')
              AND try_cast(t.value_t AS UHUGEINT) < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
         THEN CAST(try_cast(t.value_t AS UHUGEINT) AS DECIMAL(38,0)) END AS value,
    g.gas_used,
    CASE WHEN regexp_full_match(t.gas_price_t, '0[xX][0-9a-fA-F]+') THEN try_cast(t.gas_price_t AS BIGINT) END AS gas_price,
    CASE WHEN regexp_full_match(t.index_t, '0[xX][0-9a-fA-F]+') THEN try_cast(t.index_t AS BIGINT) END AS transaction_index,
    make_timestamp(CASE WHEN regexp_full_match(t.ts_t, '0[xX][0-9a-fA-F]+') THEN try_cast(t.ts_t AS BIGINT) END * 1000000) AS tx_timestamp,
    t.tx_type
  FROM tx_t t LEFT JOIN receipt_gas g ON t.tx_hash = g.tx_hash
),
fct_log_events AS (
  SELECT r.tx_hash,
    CASE WHEN regexp_full_match(nullif(json_extract_string(l.j, '$.logIndex'), ''), '0[xX][0-9a-fA-F]+')
         THEN try_cast(json_extract_string(l.j, '$.logIndex') AS BIGINT) END AS log_index,
    nullif(json_extract_string(l.j, '$.address'), '') AS address,
    nullif(json_extract_string(l.j, '$.topics[0]'), '') AS event_signature,
    nullif(json_extract_string(l.j, '$.data'), '') AS data,
    CASE WHEN regexp_full_match(nullif(json_extract_string(l.j, '$.blockNumber'), ''), '0[xX][0-9a-fA-F]+')
         THEN try_cast(json_extract_string(l.j, '$.blockNumber') AS BIGINT) END AS block_number
  FROM rc_f r, unnest(json_extract(r.body, '$.logs[*]')) AS l(j)
),
code_cur AS (
  SELECT object_key, landed_at, body FROM code_docs
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC) = 1
),
code_f AS (
  SELECT object_key, landed_at,
    CASE WHEN left(ltrim(body), 1) = '{' THEN nullif(json_extract_string(body, '$.address'), '')
         ELSE nullif(regexp_extract(object_key, 'address_code_([^/]*)\.json$', 1), '') END AS address,
    CASE WHEN left(ltrim(body), 1) = '{' THEN nullif(json_extract_string(body, '$.address_code'), '')
         ELSE nullif(json_extract_string(body, '$'), '') END AS code
  FROM code_cur
  WHERE json_valid(body) AND left(ltrim(body), 1) IN ('{', '"')
),
codes AS (
  SELECT address, code FROM code_f WHERE address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY landed_at DESC) = 1
),
sightings AS (
  SELECT tx_hash, tx_timestamp, from_address AS address FROM fct_transactions WHERE from_address IS NOT NULL
  UNION
  SELECT tx_hash, tx_timestamp, to_address AS address FROM fct_transactions WHERE to_address IS NOT NULL
),
dim_addresses AS (
  SELECT s.address,
    CASE WHEN length(c.code) > 2 THEN 'contract' ELSE 'eoa' END AS address_type,
    CASE WHEN length(c.code) > 2 THEN c.code END AS contract_code,
    min(s.tx_timestamp) AS first_seen, max(s.tx_timestamp) AS last_seen, count(*) AS total_transactions
  FROM sightings s LEFT JOIN codes c ON s.address = c.address
  GROUP BY s.address, c.code
),
contracts AS (
  SELECT address FROM dim_addresses WHERE address_type = 'contract'
)
