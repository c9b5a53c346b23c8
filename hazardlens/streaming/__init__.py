"""Structured Streaming jobs that keep the dashboard tables current."""
