"""Structured Streaming jobs: batch-log ingestion with epoch rollups, and scoring files as they land."""
