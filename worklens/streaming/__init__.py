"""Structured Streaming forms of the monthly job and its running counts.

Every query reads work-item extract files as they land in a folder, keeps its
progress in a checkpoint folder, and writes its result so that a stop and a
restart from the checkpoint neither loses nor repeats input: file sinks and
``foreachBatch`` writes keyed by batch id are idempotent on replay.
"""

from worklens.streaming.queries import (
    read_extract_stream,
    run_until_caught_up,
    classified_append,
    phrase_filter_append,
    deduplicated_append,
    category_counts_table,
    hourly_extract_counts,
    open_backlog_state,
)

__all__ = [
    "read_extract_stream", "run_until_caught_up", "classified_append", "phrase_filter_append",
    "deduplicated_append", "category_counts_table", "hourly_extract_counts",
    "open_backlog_state",
]
