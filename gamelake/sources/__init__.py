"""Readers of landed tables and JSON landings, and the manifest-committed store."""
