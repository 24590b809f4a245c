"""Structured Streaming jobs. Each one can be stopped and restarted at any point."""
