"""Structured Streaming versions of the history intake."""
