-- Fallback rows in the request-log shape, counts as recorded.
SELECT requester, CAST(NULL AS VARCHAR) AS requester_type, CAST(NULL AS VARCHAR) AS endpoint_name,
       request_time AS event_time, input_token_count AS input_tokens, output_token_count AS output_tokens,
       input_token_count + output_token_count AS total_tokens, CAST(NULL AS VARCHAR) AS destination_model
FROM fallback_log
