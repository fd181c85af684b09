"""Structured Streaming queries and the fault-tolerant tables they maintain."""
