"""Structured Streaming jobs: ingest, history, audit, quarantine, headcount and dedup."""
