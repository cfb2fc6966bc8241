"""Structured Streaming jobs: incremental drift alarms and run refresh."""
