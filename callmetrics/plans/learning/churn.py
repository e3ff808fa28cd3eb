"""Predict which of last month's active members will be inactive this month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, trunc

from callmetrics.functions.aggregates import sum_columns
from callmetrics.operators.logistic import fit_logistic
from callmetrics.plans.facts import build_activity_events
from callmetrics.plans.learning.cutoff import DEFAULT_CUTOFF
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize

# Member features, computed as of the end of each month in which the member was active.
FEATURES = {
    "idle_days": "datediff(last_day(month), last_active_on)",
    "log_idle_days": "log1p(datediff(last_day(month), last_active_on))",
    "log_active_days": "log(active_days)",
    "missed_visits": "log1p(datediff(last_day(month), last_active_on) * days_to_date"
    " / (datediff(last_active_on, first_seen_on) + 14))",
    "log_messages": "log1p(messages)",
    "log_calls": "log1p(calls)",
    "log_tips": "log1p(tips)",
    "log_earlier_days": "log1p(days_to_date - active_days)",
    "is_new": "int(days_to_date = active_days)",
}


def build_monthly_member_features(tables: Tables) -> DataFrame:
    """Return one row per member and active ``month``, with features and the ``churned`` label.

    Features are point-in-time correct: they use no events later than the row's month.
    """
    daily_activity = (
        build_activity_events(tables)
        .selectExpr("kind", "act_id", "user_id", "to_date(created_at) AS day")
        .distinct()
        .groupBy("user_id", "day")
        .agg(
            *(
                expr(f"count_if(kind = '{k}') AS {k}s")
                for k in ("message", "call", "tip")
            )
        )
    )
    monthly_activity = daily_activity.groupBy(
        "user_id", trunc("day", "month").alias("month")
    ).agg(
        count("*").alias("active_days"),
        F.min("day").alias("first_active_on"),
        F.max("day").alias("last_active_on"),
        *sum_columns("messages", "calls", "tips"),
    )
    # Each window partition has only one row per month.
    member_window = Window.partitionBy("user_id").orderBy("month")
    return (
        monthly_activity.join(
            tables["members"].select("user_id").distinct(), "user_id", "left_semi"
        )
        .withColumns(
            {
                "days_to_date": F.sum("active_days").over(member_window),
                "first_seen_on": F.min("first_active_on").over(member_window),
                "next_active_month": lead("month").over(member_window),
            }
        )
        .selectExpr(
            "user_id",
            "month",
            "next_active_month IS DISTINCT FROM add_months(month, 1) AS churned",
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def score_churn(tables: Tables, month: date) -> DataFrame:
    """Score the probability of churn in ``month`` for each member active in the previous month.

    The model is trained on earlier pairs of months, all of which ended before ``month`` began.
    """
    last_month_sql = f"add_months(DATE '{month:%Y-%m}-01', -1)"
    examples = materialize(
        build_monthly_member_features(tables).filter(f"month <= {last_month_sql}")
    )
    probability = fit_logistic(
        examples.filter(f"month < {last_month_sql}"), list(FEATURES), "churned"
    )
    return examples.filter(f"month = {last_month_sql}").select(
        "user_id", probability.alias("churn_score"), "churned"
    )


def predict_member_churn(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_CUTOFF.date()
) -> DataFrame:
    """Predict the probability that each recently active member is inactive in the coming month."""
    return score_churn(Dataset(spark, data_dir), month)
