"""Structured Streaming ingestion jobs."""
