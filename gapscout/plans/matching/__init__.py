"""Matching search queries and trends to articles."""
