"""Structured Streaming jobs: continuous fact ingest and request answering."""
