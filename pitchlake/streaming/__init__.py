"""Structured Streaming versions of the lake jobs for sources that keep arriving."""
