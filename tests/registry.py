"""The library's (spark, source_dir) functions by query name, for tests."""

from __future__ import annotations

from staylens import jobs
from staylens.streaming import bookings as streams

STREAMS = {
    "bookings_change_stream", "nightly_revenue_stream", "booking_arrivals_stream", "daily_take_stream",
    "silent_enrolments_stream",
}


def query_function(name: str):
    if name in STREAMS:
        return getattr(streams, name)
    return getattr(jobs, name)
