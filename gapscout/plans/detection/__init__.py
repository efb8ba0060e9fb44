"""Trend detection, alternative detectors and threshold tuning."""
