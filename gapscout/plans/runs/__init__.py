"""The daily job and related workflows."""
