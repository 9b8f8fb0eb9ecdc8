"""Incremental versions of reports, maintained with Structured Streaming as rows arrive."""
