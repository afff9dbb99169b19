"""Incremental jobs over landed files, kept current batch by batch with Structured Streaming."""
