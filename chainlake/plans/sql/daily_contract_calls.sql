SELECT from_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(*) AS contract_calls
FROM fct_transactions WHERE to_address IN (SELECT address FROM contracts) GROUP BY 1, 2
