SELECT c.owner_user_id AS user_id, count(*) AS calls,
       coalesce(sum(total_cost_tokens), 0)::BIGINT AS call_tokens,
       (SELECT count(*) FROM rooms r WHERE r.owner_user_id = c.owner_user_id) AS rooms_owned
FROM (SELECT DISTINCT * FROM audio_calls WHERE owner_user_id IS NOT NULL) c
GROUP BY c.owner_user_id
