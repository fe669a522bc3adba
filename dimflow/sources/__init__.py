"""Declared table schemas, validated ingestion, sample data and partitioned storage."""
