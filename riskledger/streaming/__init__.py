"""Incremental maintenance of the snapshot, status and action tables with
Structured Streaming."""
