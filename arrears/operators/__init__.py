"""Reusable DataFrame operators: deduplication, survivorship, conflicts, links, as-of join."""
