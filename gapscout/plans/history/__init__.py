"""Views and scorecards over the stored results."""
