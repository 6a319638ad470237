"""Structured Streaming jobs for lake and store ingestion and live monitoring."""
