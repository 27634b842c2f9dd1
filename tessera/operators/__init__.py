"""Reusable relational building blocks: records, grouping, layout, statistics."""
