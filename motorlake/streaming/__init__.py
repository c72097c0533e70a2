"""Structured Streaming versions of the sales loads and reports."""
