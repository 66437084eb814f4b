"""Structured Streaming jobs that incrementally maintain the results of the batch plans."""
