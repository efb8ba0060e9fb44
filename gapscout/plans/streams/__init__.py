"""Streaming jobs that run over a snapshot until all available data is processed."""
