"""Structured Streaming jobs over the raw order, item and review feeds."""
