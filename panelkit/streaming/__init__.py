"""Incremental preparation on Structured Streaming: append-only records and keyed upserts."""
