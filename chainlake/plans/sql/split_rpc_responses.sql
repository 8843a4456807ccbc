WITH r AS (
  SELECT call_id, method, params, http_status, body,
         json_extract_string(params, '$[0]') AS request_key,
         CASE WHEN json_valid(body) AND left(ltrim(body), 1) = '{' THEN true ELSE false END AS is_object
  FROM rpc_replies
),
k AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http'
         WHEN trim(coalesce(body, '')) = '' THEN 'empty'
         WHEN NOT is_object THEN 'bad_json'
         WHEN json_extract(body, '$.error') IS NOT NULL AND json_type(json_extract(body, '$.error')) <> 'NULL' THEN 'rpc_error'
         WHEN json_extract(body, '$.result') IS NULL OR json_type(json_extract(body, '$.result')) = 'NULL' THEN 'null_result'
    END AS error_kind
  FROM r
)
SELECT call_id, method, request_key, error_kind IS NULL AS ok, error_kind,
       CASE WHEN error_kind = 'rpc_error' THEN try_cast(json_extract(body, '$.error.code') AS BIGINT) END AS error_code
FROM k
