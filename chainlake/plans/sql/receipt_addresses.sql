SELECT tx_hash, 'to' AS role, nullif(json_extract_string(body, '$.to'), '') AS address FROM rc_f
WHERE nullif(json_extract_string(body, '$.to'), '') IS NOT NULL
UNION ALL
SELECT tx_hash, 'from' AS role, nullif(json_extract_string(body, '$.from'), '') AS address FROM rc_f
WHERE nullif(json_extract_string(body, '$.from'), '') IS NOT NULL
