"""Structured Streaming jobs over the replicated change feed."""
