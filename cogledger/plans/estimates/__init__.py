"""Approximate aggregates across all games."""
