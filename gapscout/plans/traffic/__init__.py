"""Search traffic by day, page, article and trend."""
