"""Reusable DataFrame operators: top-1 per group, matching, incremental merges, checks."""
