WITH required AS (
    SELECT 'users' AS table_name, id::VARCHAR AS row_key,
           COLUMNS(['id', 'email', 'email_verify_status', 'password', 'status', 'type',
                    'phone_verify_status', 'created_at', 'updated_at']) IS NULL
    FROM users
    UNION ALL BY NAME
    SELECT 'members' AS table_name, id::VARCHAR AS row_key, COLUMNS(* EXCLUDE nickname) IS NULL
    FROM members
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, id::VARCHAR AS row_key,
           COLUMNS(['id', 'user_id', 'level', 'price', 'platform_fee_percentage', 'total_minutes',
                    'is_available', 'is_verified', 'created_at', 'updated_at']) IS NULL
    FROM providers
    UNION ALL BY NAME
    SELECT 'rooms' AS table_name, id::VARCHAR AS row_key, COLUMNS(* EXCLUDE description) IS NULL
    FROM rooms
    UNION ALL BY NAME
    SELECT 'room_providers' AS table_name, concat(room_id, '|', provider_id) AS row_key,
           COLUMNS(* EXCLUDE (selected_at, left_at)) IS NULL
    FROM room_providers
    UNION ALL BY NAME
    SELECT 'room_messages' AS table_name, message_id::VARCHAR AS row_key,
           COLUMNS(* EXCLUDE (media, gift_data, deleted_at)) IS NULL
    FROM room_messages
    UNION ALL BY NAME
    SELECT 'audio_calls' AS table_name, id::VARCHAR AS row_key, COLUMNS(* EXCLUDE end_time) IS NULL
    FROM audio_calls
    UNION ALL BY NAME
    SELECT 'audio_call_providers' AS table_name, concat(audio_call_id, '|', provider_id) AS row_key,
           COLUMNS(* EXCLUDE (duration_seconds, left_at)) IS NULL
    FROM audio_call_providers
    UNION ALL BY NAME
    SELECT 'tips' AS table_name, id::VARCHAR AS row_key, COLUMNS(*) IS NULL
    FROM tips
    UNION ALL BY NAME
    SELECT 'provider_tag_catalog' AS table_name, id::VARCHAR AS row_key,
           COLUMNS(['id', 'name', 'sort_order', 'is_active', 'created_at', 'updated_at']) IS NULL
    FROM tag_catalog WHERE tag_kind = 'provider'
    UNION ALL BY NAME
    SELECT 'room_tag_catalog' AS table_name, id::VARCHAR AS row_key,
           COLUMNS(['id', 'name', 'created_at', 'updated_at']) IS NULL
    FROM tag_catalog WHERE tag_kind = 'room'
    UNION ALL BY NAME
    SELECT 'provider_tag_assignments' AS table_name, concat(tag_id, '|', provider_id) AS row_key,
           COLUMNS(['tag_id', 'provider_id']) IS NULL
    FROM tag_assignments WHERE tag_kind = 'provider'
    UNION ALL BY NAME
    SELECT 'room_tag_assignments' AS table_name, concat(room_id, '|', tag_id) AS row_key,
           room_id IS NULL AS room_id, tag_id IS NULL AS room_tag_id
    FROM tag_assignments WHERE tag_kind = 'room'
)
SELECT table_name, 'NN_' || field AS rule_name, row_key, NULL::VARCHAR AS value
FROM (UNPIVOT required ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME field VALUE missing)
WHERE missing
