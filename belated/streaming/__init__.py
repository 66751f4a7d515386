"""Structured Streaming ingestion of live click and conversion feeds."""
