"""Declared schemas and readers for the source tables."""
