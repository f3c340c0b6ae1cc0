"""Structured Streaming jobs: running hourly revenue, incremental file ingest and monthly revenue.

All run with ``trigger(availableNow=True)``: each run consumes what has
arrived and stops, and the checkpoint lets the next run continue exactly where
the last one stopped, after a crash as well.
"""

from farebox.streaming.hourly_revenue import run_hourly_revenue_stream
from farebox.streaming.incremental_ingest import run_incremental_ingest
from farebox.streaming.incremental_revenue import run_incremental_revenue

__all__ = ["run_hourly_revenue_stream", "run_incremental_ingest", "run_incremental_revenue"]
