"""Structured Streaming jobs over the sales feed as it arrives."""
