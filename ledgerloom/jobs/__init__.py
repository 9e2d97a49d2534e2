"""Batch job entry points that read inputs, write tables and report their results."""
