"""Structured Streaming loads and continuously maintained daily bars."""
