"""Structured Streaming jobs: incremental file ingest and stateful jobs over the raw feed."""
