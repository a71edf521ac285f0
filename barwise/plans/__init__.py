"""Composed stages: the batch pipeline, incremental refresh, revision store and query jobs."""
