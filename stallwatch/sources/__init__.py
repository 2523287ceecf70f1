"""Definitions of the nine source datasets, and readers for their Parquet tables and CSV files."""
