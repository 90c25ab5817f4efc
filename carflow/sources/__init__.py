"""Schemas and readers for listing exports, message logs and commit tables."""
