SELECT 'audio_call_providers' AS table_name, 'CK_ACP_Duration' AS rule_name,
       concat(audio_call_id, '|', provider_id) AS row_key, duration_seconds::VARCHAR AS value
FROM audio_call_providers
WHERE duration_seconds <= 0
