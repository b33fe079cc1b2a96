"""Structured Streaming versions of the ingestion, monitoring and scoring jobs."""
