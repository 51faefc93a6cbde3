"""Reusable ``DataFrame -> DataFrame`` steps of the enrichment and its reports."""
