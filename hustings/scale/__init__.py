"""Utilities for joins, ordering and iterative algorithms on heavily skewed data."""
