"""Structured Streaming ingest of dump files as they land in a folder."""
