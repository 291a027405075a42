"""Structured Streaming jobs: ``io`` (file-stream sources, exactly-once
append and changelog sinks, event time), ``stations`` (occupancy readings)
and ``ticks`` (stock prices)."""
