"""DataFrame transformations for trend detection and coverage matching."""
