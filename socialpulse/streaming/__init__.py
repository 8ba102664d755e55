"""Structured Streaming forms of the jobs (watermarks, keyed state, replay-safe sinks)."""
