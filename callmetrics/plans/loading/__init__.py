"""Table loading jobs: full rebuilds, batch inserts and incremental updates."""

from callmetrics.plans.loading.append import (
    append_tip_batches,
    bulk_append,
    submitted_key_conflicts,
)
from callmetrics.plans.loading.deployment import deploy_reports, deploy_sql_schema
from callmetrics.plans.loading.housekeeping import maintain_member_report
from callmetrics.plans.loading.initial import initial_load
from callmetrics.plans.loading.merges import (
    refresh_provider_minutes,
    upsert_room_providers,
)
from callmetrics.plans.loading.previews import assign_ids, conform_types, fill_defaults
from callmetrics.plans.loading.rebuild import build_and_report, rebuild_dataset
from callmetrics.plans.loading.root_causes import rejection_root_causes

__all__ = [
    "build_and_report",
    "rebuild_dataset",
    "rejection_root_causes",
    "initial_load",
    "deploy_reports",
    "deploy_sql_schema",
    "bulk_append",
    "append_tip_batches",
    "submitted_key_conflicts",
    "upsert_room_providers",
    "refresh_provider_minutes",
    "maintain_member_report",
    "conform_types",
    "fill_defaults",
    "assign_ids",
]
