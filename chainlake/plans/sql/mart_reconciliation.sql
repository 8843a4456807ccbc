WITH per_block AS (
  SELECT t.block_hash, count(*) AS n, sum(t.value) AS wei FROM fct_transactions t GROUP BY 1
),
by_block AS (
  SELECT CAST(b.block_timestamp AS DATE) AS metric_date, sum(coalesce(p.n, 0)) AS tx, sum(coalesce(p.wei, 0)) AS wei
  FROM fct_blocks b LEFT JOIN per_block p ON b.block_hash = p.block_hash GROUP BY 1
),
by_day AS (
  SELECT CAST(tx_timestamp AS DATE) AS metric_date, count(*) AS tx, sum(value) AS wei FROM fct_transactions GROUP BY 1
),
by_address AS (
  SELECT CAST(tx_timestamp AS DATE) AS metric_date, count(*) AS tx, sum(value) AS wei FROM fct_transactions GROUP BY 1
),
days AS (SELECT DISTINCT CAST(block_timestamp AS DATE) AS metric_date FROM fct_blocks),
j AS (
  SELECT d.metric_date,
         coalesce(bb.tx, 0)::BIGINT AS tx_by_block, coalesce(bd.tx, 0)::BIGINT AS tx_by_day,
         coalesce(ba.tx, 0)::BIGINT AS tx_by_address,
         coalesce(bb.wei, 0)::DECIMAL(38,0) AS wei_by_block, coalesce(bd.wei, 0)::DECIMAL(38,0) AS wei_by_day,
         coalesce(ba.wei, 0)::DECIMAL(38,0) AS wei_by_address
  FROM days d LEFT JOIN by_block bb ON d.metric_date = bb.metric_date
  LEFT JOIN by_day bd ON d.metric_date = bd.metric_date
  LEFT JOIN by_address ba ON d.metric_date = ba.metric_date
)
SELECT *, tx_by_block = tx_by_day AND tx_by_day = tx_by_address
          AND wei_by_block = wei_by_day AND wei_by_day = wei_by_address AS agrees
FROM j
