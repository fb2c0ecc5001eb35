"""Structured Streaming versions of the ingest and counting jobs.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch: no line is counted twice or skipped.
No watermark is set, so late lines (older arrival times) are never dropped.
"""

from quarry.streaming.jobs import (
    stream_bank_ingest, bank_ingest_results, stream_running_counts, latest_totals,
    stream_letter_histogram, stream_campus_counts,
)

__all__ = ["stream_bank_ingest", "bank_ingest_results", "stream_running_counts",
           "latest_totals", "stream_letter_histogram", "stream_campus_counts"]
