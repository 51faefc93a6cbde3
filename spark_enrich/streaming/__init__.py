"""Structured Streaming versions of company extraction and enrichment."""
