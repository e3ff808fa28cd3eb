"""Finance jobs: statements, revenue, pricing discrepancies and reconciliation."""

from callmetrics.plans.finance.pricing import (
    earnings_formula_gap,
    fanout_overstatement,
    list_price_deviation,
)
from callmetrics.plans.finance.reconciliation import (
    call_cost_reconciliation,
    leg_time_reconciliation,
    room_tip_reconciliation,
)
from callmetrics.plans.finance.revenue import (
    platform_revenue_rollup,
    tip_call_attribution,
    vip_spend_profile,
)
from callmetrics.plans.finance.statements import (
    provider_monthly_statements,
    token_ledger,
)

__all__ = [
    "provider_monthly_statements",
    "token_ledger",
    "platform_revenue_rollup",
    "vip_spend_profile",
    "tip_call_attribution",
    "fanout_overstatement",
    "earnings_formula_gap",
    "list_price_deviation",
    "call_cost_reconciliation",
    "leg_time_reconciliation",
    "room_tip_reconciliation",
]
