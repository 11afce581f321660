"""Structured Streaming versions of the extraction, current-state, counting and quarantine jobs."""
