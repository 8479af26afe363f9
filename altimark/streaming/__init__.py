"""Streaming loads of result lines."""
