"""When a stream runs: until its input is drained, or without end."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start a stream that ends once all available input is processed, or one that
    looks for new input every ``interval`` until it is stopped."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()
