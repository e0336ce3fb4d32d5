"""Structured Streaming loads and monitors over a landing folder of delivered lines."""
