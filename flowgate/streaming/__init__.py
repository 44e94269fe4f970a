"""Structured Streaming: ingest files as they land."""

from flowgate.streaming.arrival import (
    ArrivalOutputs,
    arrival_stream,
    latest_counts,
    read_audit,
    run_on_arrival,
    run_rejection_counts,
)
from flowgate.streaming.history import read_history, run_history
from flowgate.streaming.schema_arrival import run_schema_on_arrival, schema_changes, stored_schema
from flowgate.streaming.spec_arrival import run_spec_on_arrival

__all__ = [
    "ArrivalOutputs",
    "arrival_stream",
    "latest_counts",
    "read_audit",
    "read_history",
    "run_history",
    "run_on_arrival",
    "run_rejection_counts",
    "run_schema_on_arrival",
    "run_spec_on_arrival",
    "schema_changes",
    "stored_schema",
]
