"""Structured Streaming helpers: ordered replay, exactly-once batch outputs, carried and keyed state."""
