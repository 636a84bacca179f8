"""Incremental jobs on Structured Streaming: trip load, daily stats, weather ingest."""
