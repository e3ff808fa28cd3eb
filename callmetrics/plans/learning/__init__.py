"""Machine learning models trained on historical activity.

The predictive jobs train only on data from before a cutoff, and return the actual outcome
alongside each prediction so that every run can be evaluated.
"""

from callmetrics.plans.learning.churn import predict_member_churn
from callmetrics.plans.learning.demand import forecast_call_demand
from callmetrics.plans.learning.missed_calls import predict_missed_calls
from callmetrics.plans.learning.recommendations import recommend_providers
from callmetrics.plans.learning.segments import segment_members

__all__ = [
    "recommend_providers",
    "predict_member_churn",
    "predict_missed_calls",
    "segment_members",
    "forecast_call_demand",
]
