"""Definitions of the thirteen tables of a chat-and-call service.

Users own rooms, pay providers tokens per minute of a call, and send tips. A user may hold a paying
role (member) and a selling role (provider). User, provider and room ids are unrelated to each other
even where their values overlap.
"""

from callmetrics.model.spec import NOW, Field, ForeignKey, Key, RowRule, Table, one_of

MAX_TIP_TOKENS = 9999


def _serial_field(name: str = "id") -> Field:
    return Field(name, "bigint", required=True, assigned=True)


def _required_field(name: str, data_type: str, width: int | None = None) -> Field:
    return Field(name, data_type, required=True, width=width)


def _optional_field(name: str, data_type: str, width: int | None = None) -> Field:
    return Field(name, data_type, width=width)


def _field_with_default(
    name: str, data_type: str, default: str, width: int | None = None
) -> Field:
    return Field(name, data_type, required=True, default=default, width=width)


def _timestamp_field(name: str) -> Field:
    return _field_with_default(name, "timestamp_ntz", NOW)


USERS = Table(
    name="users",
    label="User",
    fields=(
        _serial_field(),
        _optional_field("name", "string", width=100),
        _required_field("email", "string", width=255),
        _optional_field("email_verified_at", "timestamp_ntz"),
        _field_with_default("email_verify_status", "boolean", "0"),
        _required_field("password", "string", width=255),
        _field_with_default("status", "string", "active", width=20),
        _field_with_default("type", "string", "user", width=20),
        _optional_field("country_code", "string", width=10),
        _optional_field("phone", "string", width=30),
        _field_with_default("phone_verify_status", "boolean", "0"),
        _optional_field("phone_verified_at", "timestamp_ntz"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_User", ("id",)),
    unique_keys=(Key("UQ_User_Email", ("email",)),),
    domains=(
        one_of("CK_User_Status", "status", "active", "suspended", "deleted"),
        one_of("CK_User_Type", "type", "user", "admin"),
    ),
)

MEMBERS = Table(
    name="members",
    label="Member",
    fields=(
        _serial_field(),
        _required_field("user_id", "bigint"),
        _optional_field("nickname", "string", width=100),
        _field_with_default("token_balance", "int", "0"),
        _field_with_default("vip_level", "int", "0"),
    ),
    primary_key=Key("PK_Member", ("id",)),
    unique_keys=(Key("UQ_Member_User", ("user_id",)),),
    foreign_keys=(ForeignKey("FK_Member_User", "user_id", "users", cascades=True),),
    ranges=(
        RowRule("CK_Member_Tokens", "token_balance", "token_balance < 0"),
        RowRule("CK_Member_VIP", "vip_level", "vip_level < 0"),
    ),
)

PROVIDERS = Table(
    name="providers",
    label="Provider",
    fields=(
        _serial_field(),
        _required_field("user_id", "bigint"),
        _optional_field("display_name", "string", width=100),
        _optional_field("service_type", "string", width=20),
        _optional_field("bio", "string"),
        _optional_field("avatar_url", "string", width=500),
        _field_with_default("level", "int", "1"),
        _field_with_default("price", "int", "0"),
        _field_with_default("platform_fee_percentage", "decimal(5,2)", "20.00"),
        _optional_field("rating", "decimal(3,2)"),
        _field_with_default("total_minutes", "int", "0"),
        _field_with_default("is_available", "boolean", "1"),
        _field_with_default("is_verified", "boolean", "0"),
        _optional_field("last_active_at", "timestamp_ntz"),
        _optional_field("profile_completed_at", "timestamp_ntz"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_Provider", ("id",)),
    unique_keys=(Key("UQ_Provider_User", ("user_id",)),),
    foreign_keys=(ForeignKey("FK_Provider_User", "user_id", "users", cascades=True),),
    ranges=(
        RowRule("CK_Provider_Rating", "rating", "rating < 0 OR rating > 5"),
        RowRule(
            "CK_Provider_Fee",
            "platform_fee_percentage",
            "platform_fee_percentage < 0 OR platform_fee_percentage > 100",
        ),
    ),
)

ROOMS = Table(
    name="rooms",
    label="Room",
    fields=(
        _serial_field(),
        _required_field("owner_user_id", "bigint"),
        _required_field("name", "string", width=200),
        _optional_field("description", "string"),
        _field_with_default("is_group", "boolean", "1"),
        _field_with_default("service_fee", "int", "0"),
        _field_with_default("default_tip_amount", "int", "0"),
        _field_with_default("max_provider_count", "int", "5"),
        _field_with_default("status", "string", "active", width=20),
        _field_with_default("service_type", "string", "public", width=20),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_Room", ("id",)),
    foreign_keys=(ForeignKey("FK_Room_User", "owner_user_id", "users"),),
    domains=(
        one_of("CK_Room_Status", "status", "active", "closed", "dissolved"),
        one_of("CK_Room_ServiceType", "service_type", "public", "private", "premium"),
    ),
)

ROOM_PROVIDERS = Table(
    name="room_providers",
    label="RoomProvider",
    fields=(
        _required_field("room_id", "bigint"),
        _required_field("provider_id", "bigint"),
        _required_field("user_id", "bigint"),
        _field_with_default("status", "string", "active", width=20),
        _field_with_default("tip_received", "boolean", "0"),
        _field_with_default("tip_amount", "int", "0"),
        _timestamp_field("joined_at"),
        _optional_field("selected_at", "timestamp_ntz"),
        _optional_field("left_at", "timestamp_ntz"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_RoomProvider", ("room_id", "provider_id")),
    foreign_keys=(
        ForeignKey("FK_RoomProvider_Room", "room_id", "rooms"),
        ForeignKey("FK_RoomProvider_Provider", "provider_id", "providers"),
        ForeignKey("FK_RoomProvider_User", "user_id", "users"),
    ),
    domains=(
        one_of("CK_RoomProvider_Status", "status", "active", "inactive", "removed"),
    ),
)

ROOM_MESSAGES = Table(
    name="room_messages",
    label="RoomMessage",
    fields=(
        _serial_field("message_id"),
        _required_field("room_id", "bigint"),
        _required_field("user_id", "bigint"),
        _required_field("message", "string"),
        _optional_field("media", "string", width=500),
        _field_with_default("message_type", "string", "text", width=20),
        _optional_field("gift_data", "string", width=500),
        _field_with_default("access", "boolean", "1"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
        _optional_field("deleted_at", "timestamp_ntz"),
    ),
    primary_key=Key("PK_RoomMessage", ("message_id",)),
    foreign_keys=(
        ForeignKey("FK_RoomMessage_Room", "room_id", "rooms"),
        ForeignKey("FK_RoomMessage_User", "user_id", "users"),
    ),
    domains=(
        one_of(
            "CK_RoomMessage_Type",
            "message_type",
            "text",
            "image",
            "gif",
            "gift",
            "system",
        ),
    ),
)

PROVIDER_TAG_CATALOG = Table(
    name="provider_tag_catalog",
    label="ProviderTagCatalog",
    fields=(
        _serial_field(),
        _required_field("name", "string", width=50),
        _optional_field("display_name", "string", width=100),
        _optional_field("description", "string", width=255),
        _optional_field("color", "string", width=20),
        _optional_field("category", "string", width=50),
        _field_with_default("sort_order", "int", "0"),
        _field_with_default("is_active", "boolean", "1"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_ProviderTagCatalog", ("id",)),
    unique_keys=(Key("UQ_ProviderTagCatalog", ("name",)),),
)

PROVIDER_TAG_ASSIGNMENTS = Table(
    name="provider_tag_assignments",
    label="ProviderTagAssignment",
    fields=(
        _required_field("tag_id", "bigint"),
        _required_field("provider_id", "bigint"),
    ),
    primary_key=Key("PK_ProviderTagAssignment", ("tag_id", "provider_id")),
    foreign_keys=(
        ForeignKey("FK_PTA_Tag", "tag_id", "provider_tag_catalog"),
        ForeignKey("FK_PTA_Provider", "provider_id", "providers"),
    ),
)

ROOM_TAG_CATALOG = Table(
    name="room_tag_catalog",
    label="RoomTagCatalog",
    fields=(
        _serial_field(),
        _required_field("name", "string", width=50),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_RoomTagCatalog", ("id",)),
    unique_keys=(Key("UQ_RoomTagCatalog", ("name",)),),
)

ROOM_TAG_ASSIGNMENTS = Table(
    name="room_tag_assignments",
    label="RoomTagAssignment",
    fields=(
        _required_field("room_id", "bigint"),
        _required_field("room_tag_id", "bigint"),
    ),
    primary_key=Key("PK_RoomTagAssignment", ("room_id", "room_tag_id")),
    foreign_keys=(
        ForeignKey("FK_RTA_Room", "room_id", "rooms"),
        ForeignKey("FK_RTA_Catalog", "room_tag_id", "room_tag_catalog"),
    ),
)

AUDIO_CALLS = Table(
    name="audio_calls",
    label="AudioCall",
    fields=(
        _serial_field(),
        _required_field("room_id", "bigint"),
        _required_field("owner_user_id", "bigint"),
        _required_field("provider_user_id", "bigint"),
        _field_with_default("status", "string", "active", width=20),
        _timestamp_field("start_time"),
        _optional_field("end_time", "timestamp_ntz"),
        _field_with_default("total_cost_tokens", "int", "0"),
        _field_with_default("artist_earnings_total", "int", "0"),
        _field_with_default("platform_earnings_total", "int", "0"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_AudioCall", ("id",)),
    foreign_keys=(
        ForeignKey("FK_AudioCall_Room", "room_id", "rooms"),
        ForeignKey("FK_AudioCall_Owner", "owner_user_id", "users"),
        ForeignKey("FK_AudioCall_Provider", "provider_user_id", "users"),
    ),
    domains=(
        one_of(
            "CK_AudioCall_Status", "status", "active", "ended", "missed", "cancelled"
        ),
    ),
)

# Each row is a call leg: one provider's participation in one call.
AUDIO_CALL_PROVIDERS = Table(
    name="audio_call_providers",
    label="AudioCallProvider",
    fields=(
        _required_field("audio_call_id", "bigint"),
        _required_field("provider_id", "bigint"),
        _field_with_default("price_tokens", "int", "0"),
        _optional_field("duration_seconds", "int"),
        _timestamp_field("joined_at"),
        _optional_field("left_at", "timestamp_ntz"),
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    primary_key=Key("PK_AudioCallProvider", ("audio_call_id", "provider_id")),
    foreign_keys=(
        ForeignKey("FK_ACP_Call", "audio_call_id", "audio_calls"),
        ForeignKey("FK_ACP_Provider", "provider_id", "providers"),
    ),
    ranges=(RowRule("CK_ACP_Duration", "duration_seconds", "duration_seconds < 1"),),
)

TIPS = Table(
    name="tips",
    label="Tip",
    fields=(
        _serial_field(),
        _required_field("provider_id", "bigint"),
        _required_field("sender_user_id", "bigint"),
        _field_with_default("tip_type", "string", "coins", width=20),
        _required_field("tip_amount_tokens", "int"),
        _timestamp_field("created_at"),
    ),
    primary_key=Key("PK_Tip", ("id",)),
    foreign_keys=(
        ForeignKey("FK_Tip_Provider", "provider_id", "providers"),
        ForeignKey("FK_Tip_Sender", "sender_user_id", "users"),
    ),
    domains=(one_of("CK_Tip_Type", "tip_type", "coins", "gift", "super_gift"),),
    # This is the only check constraint that rejects nulls.
    ranges=(
        RowRule(
            "CK_Tip_Amount",
            "tip_amount_tokens",
            "tip_amount_tokens IS NULL OR tip_amount_tokens < 1"
            f" OR tip_amount_tokens > {MAX_TIP_TOKENS}",
        ),
    ),
)

# Topologically sorted: every table comes after the tables it references.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        USERS,
        MEMBERS,
        PROVIDERS,
        ROOMS,
        ROOM_PROVIDERS,
        ROOM_MESSAGES,
        PROVIDER_TAG_CATALOG,
        PROVIDER_TAG_ASSIGNMENTS,
        ROOM_TAG_CATALOG,
        ROOM_TAG_ASSIGNMENTS,
        AUDIO_CALLS,
        AUDIO_CALL_PROVIDERS,
        TIPS,
    )
}


def references_to(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return a (child table, foreign key) pair for every foreign key that references ``parent``."""
    return [
        (child, key)
        for child in TABLES.values()
        for key in child.foreign_keys
        if key.parent == parent.name
    ]


def load_order() -> list[list[Table]]:
    """Group the tables into dependency levels, each of which references only earlier levels."""
    depth: dict[str, int] = {}
    for name, table in TABLES.items():
        depth[name] = max(
            (depth[key.parent] + 1 for key in table.foreign_keys), default=0
        )
    return [
        [table for name, table in TABLES.items() if depth[name] == level]
        for level in sorted(set(depth.values()))
    ]
