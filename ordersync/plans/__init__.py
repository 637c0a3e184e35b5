"""Pipelines (whole syncs) and the named query entry points."""
