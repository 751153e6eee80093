"""Batch jobs: entry points that take paths, run operators and write the results."""
