"""Sinks with atomic writes: typed tables and text reports."""
