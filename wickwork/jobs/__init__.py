"""Batch jobs that maintain tables. Each is safe to rerun after a failure."""
