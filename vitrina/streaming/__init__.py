"""Structured Streaming jobs over the shop's feeds."""
