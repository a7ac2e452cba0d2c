"""Structured Streaming jobs. Each stores its checkpoint and tables in one output folder."""
