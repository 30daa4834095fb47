"""Readers and writers for input tables, topic file directories and the document store."""
