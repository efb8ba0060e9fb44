"""Models trained on the tables, and the integration with a hosted language model."""
