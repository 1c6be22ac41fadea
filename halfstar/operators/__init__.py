"""Reusable DataFrame transformations: joins, splits, statistics, top-N rankings and merges."""
