"""Structured Streaming jobs that keep the cleaned and summary tables current."""
