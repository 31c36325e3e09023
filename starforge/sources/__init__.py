"""Readers and writers: raw tables, the table store, and landed CSV files."""
