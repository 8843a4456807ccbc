SELECT from_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(DISTINCT to_address) AS unique_interactions
FROM fct_transactions GROUP BY 1, 2
