"""Structured Streaming drivers: the load and both marts kept current from arriving files."""
