"""Structured Streaming jobs: continuous sync ingest, alerting and dashboard counters."""
