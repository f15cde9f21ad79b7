"""Readers and writers for the raw feeds and stored tables."""
