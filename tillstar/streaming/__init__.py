"""Structured Streaming jobs that load and monitor data from a landing folder."""

from tillstar.streaming.csv_ingest import stream_csv_ingest
from tillstar.streaming.monitors import (
    stream_landing_monitor,
    stream_unknown_member_alerts,
)
from tillstar.streaming.upserts import (
    stream_silver_upsert,
    stream_star_upsert,
    stream_store_year_units,
)

__all__ = [
    "stream_csv_ingest",
    "stream_landing_monitor",
    "stream_silver_upsert",
    "stream_star_upsert",
    "stream_store_year_units",
    "stream_unknown_member_alerts",
]
