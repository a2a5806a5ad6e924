"""Structured Streaming jobs that update tables incrementally with exactly-once semantics.

Each job returns a configured stream writer; the caller sets the trigger and starts it. Late data is never dropped.
"""
