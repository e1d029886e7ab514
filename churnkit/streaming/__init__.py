"""Incremental ingestion of raw landing folders with Structured Streaming."""
