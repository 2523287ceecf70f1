"""Sales follow-up on Spark: find new buyers with stalled outreach and suggest hospitals to them."""

__version__ = "0.1.0"
