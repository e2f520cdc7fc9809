"""Structured Streaming jobs over the run history and the event layer."""
