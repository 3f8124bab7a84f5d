"""Structured Streaming jobs, idempotent sinks and bounded consumer runs."""
