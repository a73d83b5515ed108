"""Shared Spark utilities for sorting, joining, sampling and merging."""
