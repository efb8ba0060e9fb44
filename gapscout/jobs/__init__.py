"""Batch jobs. Each job reads its inputs, updates warehouse tables and is safe to rerun."""
