"""Reusable DataFrame operators: relational helpers, statistics, clustering, learning."""
