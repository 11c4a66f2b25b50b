"""Operators: aggregates, reshaping, ranking and skew-safe joins."""
