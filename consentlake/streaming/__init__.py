"""Structured Streaming jobs over landed feeds and deliveries."""
