"""Structured Streaming jobs that update stored tables with exactly-once semantics across redeliveries and restarts.

The jobs accept any streaming DataFrame; ``log`` provides a file-based source. No job uses an event-time watermark,
so late events are never dropped.
"""
