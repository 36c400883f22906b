"""Structured Streaming jobs that keep release tables current as deliveries arrive."""
