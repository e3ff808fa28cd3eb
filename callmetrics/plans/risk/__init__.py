"""Trust and safety reports: linked accounts, suspicious payments and provider presence anomalies."""

from callmetrics.plans.risk.abuse import detect_tip_abuse
from callmetrics.plans.risk.networks import (
    duplicate_account_clusters,
    payment_influence_rank,
    suspended_user_reach,
    tip_rings,
)
from callmetrics.plans.risk.presence import (
    call_roster_mismatches,
    provider_double_billing,
    room_capacity_breaches,
)

__all__ = [
    "duplicate_account_clusters",
    "tip_rings",
    "payment_influence_rank",
    "suspended_user_reach",
    "detect_tip_abuse",
    "call_roster_mismatches",
    "provider_double_billing",
    "room_capacity_breaches",
]
