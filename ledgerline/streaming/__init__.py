"""Structured Streaming upkeep of client documents."""
