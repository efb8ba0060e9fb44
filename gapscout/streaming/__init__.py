"""Streaming jobs that keep tables up to date between daily runs.

No job drops late data, because facts and model answers can arrive weeks late and must still be counted. Unbounded
state is therefore stored in layered tables rather than in Spark's state store. Each micro-batch appends one layer
per table and reads only the rows for the affected keys.
"""
