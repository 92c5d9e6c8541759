"""Incremental sync of change feeds into landing tables with Structured Streaming."""
