"""Structured Streaming jobs.

A job is a function that takes a `JobRunner`, starts its queries on it, and returns a function that
reads the job's current result.
"""
