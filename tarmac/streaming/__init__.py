"""Structured Streaming versions of the ingest, report and scoring jobs."""
