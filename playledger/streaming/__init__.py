"""Structured Streaming jobs over arriving listen shard files."""
