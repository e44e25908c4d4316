-- Fallback token counts, filled from characters as floor((characters + 1) / 4) where missing.
SELECT requester, request_time,
       COALESCE(input_token_count, CAST(floor((input_character_count + 1) / 4) AS BIGINT)) AS input_tokens,
       input_token_count IS NULL AND input_character_count IS NOT NULL AS input_estimated,
       COALESCE(output_token_count, CAST(floor((output_character_count + 1) / 4) AS BIGINT)) AS output_tokens,
       output_token_count IS NULL AND output_character_count IS NOT NULL AS output_estimated
FROM fallback_log
