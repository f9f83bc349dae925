"""Structured Streaming jobs over arriving receipts."""
