SELECT c.cohort_date, d.days_since::INTEGER AS days_since, c.cohort_size,
  COUNT(s.address) AS active_addresses, COUNT(s.address) / c.cohort_size AS retention
FROM (
  SELECT cohort_date, COUNT(*) AS cohort_size
  FROM (SELECT MIN(tx_timestamp::DATE) AS cohort_date FROM fct_transactions WHERE tx_timestamp IS NOT NULL AND from_address IS NOT NULL GROUP BY from_address)
  GROUP BY cohort_date
) c
CROSS JOIN LATERAL (
  SELECT UNNEST(range(0, (SELECT MAX(tx_timestamp::DATE) FROM fct_transactions WHERE from_address IS NOT NULL) - c.cohort_date + 1)) AS days_since
) d
LEFT JOIN (
  SELECT DISTINCT from_address AS address, tx_timestamp::DATE AS day,
    MIN(tx_timestamp::DATE) OVER (PARTITION BY from_address) AS cohort_date
  FROM fct_transactions WHERE tx_timestamp IS NOT NULL AND from_address IS NOT NULL
) s ON s.cohort_date = c.cohort_date AND s.day - s.cohort_date = d.days_since
GROUP BY c.cohort_date, d.days_since, c.cohort_size
