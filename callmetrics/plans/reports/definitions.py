"""Spark SQL definitions of the functions, computed columns and standard reports on the model tables.

Unlike a DataFrame, a SQL statement can be persisted, and a view created from it lists its tables'
files again on every query. Each report returns the same rows as the job of the same name.
"""

from callmetrics.model.tables import MAX_TIP_TOKENS, TABLES

# The part of CREATE FUNCTION after the name. Spark inlines SQL functions into the calling query.
FUNCTIONS = {
    "compute_call_duration": """
        (start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ) RETURNS BIGINT
        COMMENT 'The signed number of second boundaries between two times'
        RETURN CAST(end_time - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)
             - CAST(start_time - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)""",
    "compute_artist_earn": """
        (price BIGINT, seconds BIGINT) RETURNS BIGINT
        COMMENT 'Whole tokens earned at a price per minute, after the flat 20% fee'
        RETURN coalesce(try_multiply(price, seconds) div 75,
                        CAST(price AS decimal(19,0)) * seconds div 75)""",
    "validate_tip_amount": f"""
        (amount BIGINT) RETURNS INT
        COMMENT '1 for an allowed tip, otherwise 0'
        RETURN IF(amount >= 1 AND amount <= {MAX_TIP_TOKENS}, 1, 0)""",
    "validate_call_duration": """
        (seconds BIGINT) RETURNS INT
        COMMENT '1 for a positive duration, otherwise 0'
        RETURN IF(seconds > 0, 1, 0)""",
}

COMPUTED_COLUMNS = {
    "audio_calls": ["compute_call_duration(start_time, end_time) AS duration_seconds"],
    "audio_call_providers": [
        "compute_artist_earn(price_tokens, duration_seconds) AS artist_earn"
    ],
}

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table.label}' AS tbl, count(*) AS rows FROM {name}"
    for name, table in TABLES.items()
)

FINISHED_CALLS_SQL = """
SELECT DISTINCT id, start_time, end_time, duration_seconds
FROM audio_calls
WHERE end_time IS NOT NULL
"""

PROVIDER_EARNINGS_SQL = """
SELECT p.id AS provider_id, u.name AS provider_name, p.service_type, p.rating,
       coalesce(l.calls, 0) AS total_calls,
       coalesce(CAST(l.seconds AS decimal(28,0)) * coalesce(t.tip_count, 1) div 60, 0)
           AS total_call_minutes,
       CAST(coalesce(CAST(l.gross * coalesce(t.tip_count, 1) AS decimal(28,0))
                     * CAST((100 - p.platform_fee_percentage) * 0.01 AS decimal(6,4)), 0)
            AS decimal(38,4)) AS total_call_earnings,
       coalesce(t.tokens * coalesce(l.legs, 1), 0) AS total_tips_received,
       CAST(total_call_earnings + total_tips_received AS decimal(38,4)) AS grand_total_earnings
FROM providers p
JOIN users u ON u.id = p.user_id
LEFT JOIN (
    SELECT provider_id, count(*) AS legs, count(DISTINCT audio_call_id) AS calls,
           sum(duration_seconds) AS seconds,
           CAST(sum(bigint(price_tokens) * duration_seconds div 60) AS decimal(28,0)) AS gross
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    GROUP BY provider_id
) l ON l.provider_id = p.id
LEFT JOIN (
    SELECT provider_id, count(*) AS tip_count, sum(tip_amount_tokens) AS tokens
    FROM (SELECT DISTINCT id, provider_id, tip_amount_tokens FROM tips)
    GROUP BY provider_id
) t ON t.provider_id = p.id
"""

_LIVE_MESSAGES_SQL = """
    SELECT room_id, count(DISTINCT message_id) AS messages
    FROM room_messages
    WHERE deleted_at IS NULL
    GROUP BY room_id
"""

ACTIVE_ROOM_OVERVIEW_SQL = f"""
SELECT r.id AS room_id, r.name AS room_name, r.service_type, u.name AS owner_name,
       r.max_provider_count, coalesce(l.hosted, 0) AS active_provider_count,
       coalesce(m.messages, 0) AS total_messages, t.room_tags, r.created_at
FROM rooms r
JOIN users u ON u.id = r.owner_user_id
LEFT JOIN (
    SELECT room_id, count(DISTINCT provider_id) AS hosted
    FROM room_providers
    WHERE lower(rtrim(status)) = 'active'
    GROUP BY room_id
) l ON l.room_id = r.id
LEFT JOIN ({_LIVE_MESSAGES_SQL}) m ON m.room_id = r.id
LEFT JOIN (
    SELECT room_id, listagg(c.name, ', ') WITHIN GROUP (ORDER BY c.name) AS room_tags
    FROM (SELECT DISTINCT * FROM room_tag_assignments)
    JOIN room_tag_catalog c ON c.id = room_tag_id
    GROUP BY room_id
) t ON t.room_id = r.id
WHERE lower(rtrim(r.status)) = 'active'
"""

MEMBER_ROOM_ACTIVITY_SQL = f"""
SELECT u.id AS user_id, u.name AS member_name, m.vip_level, m.token_balance,
       coalesce(c.calls, 0) AS total_calls_made,
       coalesce(c.tokens * coalesce(t.tip_count, 1), 0) AS total_tokens_spent_on_calls,
       coalesce(t.tokens * coalesce(c.calls, 1), 0) AS total_tokens_spent_on_tips,
       total_tokens_spent_on_calls + total_tokens_spent_on_tips AS total_tokens_spent,
       coalesce(o.owned, 0) AS total_rooms_owned,
       coalesce(o.active, 0) AS active_rooms_owned,
       coalesce(o.messages, 0) AS total_messages_in_rooms,
       coalesce(h.hosted, 0) AS total_active_providers_in_rooms
FROM users u
JOIN (
    SELECT user_id, min_by(vip_level, id) AS vip_level, min_by(token_balance, id) AS token_balance
    FROM members
    GROUP BY user_id
) m ON m.user_id = u.id
LEFT JOIN (
    SELECT owner_user_id, count(*) AS calls, sum(total_cost_tokens) AS tokens
    FROM (SELECT DISTINCT id, owner_user_id, total_cost_tokens FROM audio_calls)
    GROUP BY owner_user_id
) c ON c.owner_user_id = u.id
LEFT JOIN (
    SELECT sender_user_id, count(*) AS tip_count, sum(tip_amount_tokens) AS tokens
    FROM (SELECT DISTINCT id, sender_user_id, tip_amount_tokens FROM tips)
    GROUP BY sender_user_id
) t ON t.sender_user_id = u.id
LEFT JOIN (
    SELECT owner_user_id, count(*) AS owned, count_if(lower(rtrim(status)) = 'active') AS active,
           sum(messages) AS messages
    FROM rooms
    LEFT JOIN ({_LIVE_MESSAGES_SQL}) ON room_id = id
    GROUP BY owner_user_id
) o ON o.owner_user_id = u.id
LEFT JOIN (
    SELECT owner_user_id, count(DISTINCT provider_id) AS hosted
    FROM rooms
    JOIN room_providers l ON room_id = id AND lower(rtrim(l.status)) = 'active'
    GROUP BY owner_user_id
) h ON h.owner_user_id = u.id
"""

REPORT_DEFINITIONS = {
    "provider_earnings": PROVIDER_EARNINGS_SQL,
    "active_room_overview": ACTIVE_ROOM_OVERVIEW_SQL,
    "member_room_activity": MEMBER_ROOM_ACTIVITY_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "finished_calls": FINISHED_CALLS_SQL,
}
