"""Incremental and streaming versions of the preparation and search jobs."""
