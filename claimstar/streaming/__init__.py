"""Structured Streaming loads of claim headers and lines."""
