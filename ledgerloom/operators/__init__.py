"""Reusable DataFrame transformations: business rules and utilities for handling data skew."""
