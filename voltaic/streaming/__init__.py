"""Structured Streaming jobs over landed raw lines: incremental load, running
aggregates and alerts, each restartable from its checkpoint."""
