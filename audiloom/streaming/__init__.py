"""Structured Streaming jobs that keep tables up to date between the daily batch runs."""
