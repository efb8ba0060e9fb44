"""Predefined queries over a table snapshot, each a function of ``(spark, folder)``.

The queries run the library's operators, reports and jobs against a folder of Parquet tables. Jobs that
write use a temporary warehouse, so the snapshot is never modified. Each subpackage includes ``.sql`` files
with DuckDB reference implementations of its queries; the tests compare the two results.
"""
