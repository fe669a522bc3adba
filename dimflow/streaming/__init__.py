"""Structured Streaming versions of the ingest, merge and purchase-monitoring jobs."""
