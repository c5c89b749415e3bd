"""Structured Streaming jobs over catalog deliveries as they land."""

from tablewash.streaming.catalog_stream import (
    batch_date_counts_stream,
    delivery_stream,
    first_records_stream,
    ingest_stream,
    read_ingest_table,
    read_latest_counts,
)

__all__ = [
    "batch_date_counts_stream",
    "delivery_stream",
    "first_records_stream",
    "ingest_stream",
    "read_ingest_table",
    "read_latest_counts",
]
