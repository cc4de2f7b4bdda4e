"""Continuous variants of the analyses on Structured Streaming."""
