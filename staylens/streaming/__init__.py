"""Structured Streaming jobs over the booking and subscription change streams."""
