"""Constraint checks, and merge and delete jobs that preserve referential integrity."""

from callmetrics.plans.integrity.anonymization import anonymize_deleted_users
from callmetrics.plans.integrity.checks import (
    check_domains,
    check_foreign_keys,
    check_length,
    check_not_null,
    check_primary_key,
    check_ranges,
    check_unique,
    integrity_audit,
    screen_call_durations,
    screen_tip_amounts,
)
from callmetrics.plans.integrity.deletion import (
    cascade_delete,
    purge_parents,
    restrict_delete,
    restrict_delete_parents,
)
from callmetrics.plans.integrity.discovery import discover_rules
from callmetrics.plans.integrity.merging import merge_duplicates
from callmetrics.plans.integrity.typos import mistyped_unique_values

__all__ = [
    "integrity_audit",
    "check_not_null",
    "check_length",
    "check_primary_key",
    "check_unique",
    "check_foreign_keys",
    "check_domains",
    "check_ranges",
    "screen_tip_amounts",
    "screen_call_durations",
    "mistyped_unique_values",
    "discover_rules",
    "merge_duplicates",
    "restrict_delete",
    "restrict_delete_parents",
    "cascade_delete",
    "purge_parents",
    "anonymize_deleted_users",
]
