"""Structured Streaming jobs. Late rows are never dropped, and every job can be restarted."""
