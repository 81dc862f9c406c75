"""Incremental loading and counting: keyed tables fed batch by batch, and
Structured Streaming versions of the loading and counting jobs."""
