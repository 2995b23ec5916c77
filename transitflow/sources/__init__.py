"""Readers and writers for the feed tables, documents and streams."""
