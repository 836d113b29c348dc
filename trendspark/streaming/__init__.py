"""Streaming jobs over record deliveries."""
