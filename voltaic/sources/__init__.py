"""Readers that turn landed files, broker records and stored tables into readings."""
