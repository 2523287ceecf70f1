"""Streaming jobs that update tables incrementally. They never drop late data and restart safely."""
