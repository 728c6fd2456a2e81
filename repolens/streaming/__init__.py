"""Structured Streaming jobs: incremental refresh and the commit stream."""
