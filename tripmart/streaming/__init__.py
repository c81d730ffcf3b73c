"""Streaming versions of the staging and counting jobs."""
