SELECT * FROM (VALUES
    ('User', (SELECT count(*) FROM users)),
    ('Member', (SELECT count(*) FROM members)),
    ('Provider', (SELECT count(*) FROM providers)),
    ('Room', (SELECT count(*) FROM rooms)),
    ('RoomProvider', (SELECT count(*) FROM room_providers)),
    ('RoomMessage', (SELECT count(*) FROM room_messages)),
    ('ProviderTagCatalog', (SELECT count(*) FROM tag_catalog WHERE tag_kind = 'provider')),
    ('ProviderTagAssignment', (SELECT count(*) FROM tag_assignments WHERE tag_kind = 'provider')),
    ('RoomTagCatalog', (SELECT count(*) FROM tag_catalog WHERE tag_kind = 'room')),
    ('RoomTagAssignment', (SELECT count(*) FROM tag_assignments WHERE tag_kind = 'room')),
    ('AudioCall', (SELECT count(*) FROM audio_calls)),
    ('AudioCallProvider', (SELECT count(*) FROM audio_call_providers)),
    ('Tip', (SELECT count(*) FROM tips))
) AS counts (tbl, "rows")
