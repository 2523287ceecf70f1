"""Stages of the daily follow-up job."""
