"""Standard reports on provider earnings, rooms and members, plus load validation checks."""

from callmetrics.plans.reports.calls import (
    artist_earnings,
    call_durations,
    finished_calls,
)
from callmetrics.plans.reports.members import (
    member_room_activity,
    member_room_activity_corrected,
    member_spend,
    member_spend_corrected,
)
from callmetrics.plans.reports.providers import (
    provider_directory,
    provider_earnings,
    provider_earnings_corrected,
    top_providers_by_tag,
)
from callmetrics.plans.reports.publish import publish_reports
from callmetrics.plans.reports.rooms import (
    active_room_overview,
    owner_room_stats,
    room_tag_performance,
)
from callmetrics.plans.reports.tables import table_row_counts, typed_scan

__all__ = [
    "provider_earnings",
    "provider_earnings_corrected",
    "provider_directory",
    "top_providers_by_tag",
    "active_room_overview",
    "owner_room_stats",
    "room_tag_performance",
    "member_spend",
    "member_spend_corrected",
    "member_room_activity",
    "member_room_activity_corrected",
    "call_durations",
    "finished_calls",
    "artist_earnings",
    "table_row_counts",
    "typed_scan",
    "publish_reports",
]
