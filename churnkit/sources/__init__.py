"""Readers and writers: raw folders, catalog tables and landing lines."""
