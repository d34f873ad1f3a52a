"""Incremental jobs that consume extracts as streams."""
