"""Parsing and loading API responses, CSV exports and articles."""
