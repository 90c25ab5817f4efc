"""Structured Streaming jobs: the service's continuous queries, its readers and log streams."""
