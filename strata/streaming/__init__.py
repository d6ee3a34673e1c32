"""Structured Streaming jobs over arriving survey deliveries."""
