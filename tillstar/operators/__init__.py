"""Reusable DataFrame operators: filters, dedup, surrogate keys, joins, aggregates, set operations and contract checks."""
