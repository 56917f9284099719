"""Structured Streaming jobs that update tables incrementally as logs, jobs and transfers arrive."""
