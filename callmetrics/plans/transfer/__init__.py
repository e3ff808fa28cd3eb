"""Text export and restore of a dataset, and reconciliation between two copies of it."""

from callmetrics.plans.transfer.comparison import compare_loads
from callmetrics.plans.transfer.text_exports import export_text, restore_text

__all__ = ["export_text", "restore_text", "compare_loads"]
