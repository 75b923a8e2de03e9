"""Relational building blocks that need more than one Spark call."""

from tallyard.operators.keys import dense_number, first_per_key, insert_ignore, top_n

__all__ = ["dense_number", "first_per_key", "insert_ignore", "top_n"]
