"""Readers and writers: raw CSV exports and the table store."""
