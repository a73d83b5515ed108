"""Batch jobs that read from a store, apply operators, and write tables or reports."""
