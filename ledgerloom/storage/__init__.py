"""Storage layer: commits, half-year and streaming tables, file listings, exports and shared scratch space."""
