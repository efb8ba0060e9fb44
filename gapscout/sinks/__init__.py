"""Output tables and views maintained by the jobs."""
