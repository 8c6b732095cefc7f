"""Structured Streaming versions of the recurring syncs."""

from replika.streaming.sync import (
    read_table_stream,
    stream_feed,
    stream_reported_hours,
    stream_upsert,
)

__all__ = ["read_table_stream", "stream_feed", "stream_reported_hours", "stream_upsert"]
