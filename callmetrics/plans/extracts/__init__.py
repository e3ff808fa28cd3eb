"""Drill-down extracts: detail rows and subtotals for tracing report metrics to their source."""

from callmetrics.plans.extracts.billing import (
    billed_seconds_by_call,
    leg_gross_tokens,
    leg_net_tokens,
    leg_whole_payouts,
    legs_with_computed_columns,
    provider_call_counts,
    provider_fanout_factors,
    provider_net_call_earnings,
)
from callmetrics.plans.extracts.payments import (
    call_balances,
    gifts_and_large_tips,
    member_tips,
    payers_with_rooms,
    payment_rows,
    provider_tip_totals,
    stamped_tip_submissions,
    tip_validity,
    tippers_by_volume,
)
from callmetrics.plans.extracts.rooms import (
    active_links,
    active_room_index,
    assigned_tags,
    delivered_message_count,
    link_lengths,
    live_messages,
    owner_active_rooms,
    room_call_reach,
    room_last_activity,
    room_mix,
    room_owners,
    room_rosters,
    room_settings,
    room_tag_labels,
)

__all__ = [
    "room_settings",
    "room_owners",
    "room_mix",
    "active_room_index",
    "owner_active_rooms",
    "active_links",
    "link_lengths",
    "room_rosters",
    "assigned_tags",
    "room_tag_labels",
    "live_messages",
    "delivered_message_count",
    "room_last_activity",
    "room_call_reach",
    "legs_with_computed_columns",
    "leg_gross_tokens",
    "leg_net_tokens",
    "leg_whole_payouts",
    "billed_seconds_by_call",
    "provider_call_counts",
    "provider_net_call_earnings",
    "provider_fanout_factors",
    "payment_rows",
    "call_balances",
    "payers_with_rooms",
    "member_tips",
    "provider_tip_totals",
    "tippers_by_volume",
    "tip_validity",
    "gifts_and_large_tips",
    "stamped_tip_submissions",
]
