"""Incremental maintenance of stored tables. Every update is idempotent."""
