"""Structured Streaming jobs: event ingest, daily purchases, online table upkeep."""
