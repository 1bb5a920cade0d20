"""Composite jobs: layer derivation, refreshes and merges."""
