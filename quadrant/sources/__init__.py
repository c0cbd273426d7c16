"""Readers for stored tables, parsers for raw feeds, and writers."""
