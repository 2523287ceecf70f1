"""Column expressions for the ids, timestamps and codes in the exports."""
