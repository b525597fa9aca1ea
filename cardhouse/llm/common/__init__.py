"""Shared utilities for corpus operators: row keys, skew-resistant joins, bucketed storage and executor-side helpers."""
