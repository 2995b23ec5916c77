"""Structured Streaming sources, sinks and stateful live-state operators."""
