"""Structured Streaming jobs: deduplicated event ingest and continuously updated per-customer tables."""
