"""Approximate aggregations for the largest tables, using mergeable sketches of bounded size."""
