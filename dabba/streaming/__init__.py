"""Structured Streaming jobs: file ingest and incremental curation, history and fact."""
