"""Data quality checks on the exports, and audits of what the daily rules miss or exclude."""
