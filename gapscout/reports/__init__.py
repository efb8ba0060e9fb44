"""Read-only reports on the facts, matching and stored results."""
