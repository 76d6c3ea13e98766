"""Reusable DataFrame operators: dedup, bounded joins, quantiles and the insert-only merge."""
