"""Structured Streaming jobs that incrementally update tables as input files arrive.

Rows can arrive days late or be redelivered at any time, and each must be counted exactly once. The
jobs therefore use no watermarks: deduplication state is kept indefinitely, in RocksDB or a table,
and the results do not depend on arrival order, batch sizes or restarts.

Each entry point processes all available files and returns its output table. When called again with
the same ``output_dir``, it resumes from its checkpoint. With ``TriggerConfig(every=...)`` it runs
until stopped.
"""

from callmetrics.streaming.billing import stream_call_billing
from callmetrics.streaming.calls import stream_call_changes
from callmetrics.streaming.earnings import stream_provider_earnings
from callmetrics.streaming.overdue import stream_overdue_calls
from callmetrics.streaming.rooms import stream_message_windows, stream_room_overview
from callmetrics.streaming.tips import stream_tip_bursts, stream_tip_ingest
from callmetrics.streaming.visits import stream_user_sessions

__all__ = [
    "stream_tip_ingest",
    "stream_tip_bursts",
    "stream_provider_earnings",
    "stream_room_overview",
    "stream_message_windows",
    "stream_call_changes",
    "stream_call_billing",
    "stream_overdue_calls",
    "stream_user_sessions",
]
