"""Structured Streaming jobs over the staged-record stream."""
