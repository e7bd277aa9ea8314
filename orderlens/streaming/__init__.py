"""Structured Streaming sources, runners and streaming versions of the jobs."""
