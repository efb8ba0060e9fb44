"""Data quality audits of the inputs and stored results."""
