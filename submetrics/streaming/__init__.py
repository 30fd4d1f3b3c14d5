"""Structured Streaming jobs that keep monthly usage totals and validate arriving events."""
