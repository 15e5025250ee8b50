"""Incremental versions of the ingest and scoring jobs on Structured Streaming."""
