"""Structured Streaming jobs that keep forum results current as rows arrive."""
