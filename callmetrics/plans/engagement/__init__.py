"""Engagement metrics: chat, calls, sign-ups, and approximate aggregates for dashboards."""

from callmetrics.plans.engagement.calls import (
    call_outcomes_by_provider,
    peak_concurrent_calls,
)
from callmetrics.plans.engagement.chat import (
    approx_similar_rooms,
    messages_during_calls,
    room_chat_sessions,
    room_recent_messages,
)
from callmetrics.plans.engagement.estimates import (
    approx_active_users,
    approx_busiest_rooms,
    approx_call_duration_quantiles,
)
from callmetrics.plans.engagement.users import (
    signup_cohort_retention,
    user_conversion_funnel,
    user_role_summary,
)

__all__ = [
    "room_recent_messages",
    "room_chat_sessions",
    "messages_during_calls",
    "approx_similar_rooms",
    "call_outcomes_by_provider",
    "peak_concurrent_calls",
    "signup_cohort_retention",
    "user_conversion_funnel",
    "user_role_summary",
    "approx_active_users",
    "approx_busiest_rooms",
    "approx_call_duration_quantiles",
]
