"""Readers for the raw line tables and parsers for each log layout."""
