"""Structured Streaming jobs: continuous ingest, stock fold and count audit."""
