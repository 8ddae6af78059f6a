"""Continuous ingestion of trip reports and head counts with Structured Streaming."""
