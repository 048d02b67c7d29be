"""Structured Streaming jobs over the milestone and reason facts."""
