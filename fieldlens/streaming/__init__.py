"""Structured Streaming jobs: incremental cleaning, running totals and upserts."""
