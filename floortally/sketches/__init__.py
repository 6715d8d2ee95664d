"""Approximate aggregations using fixed-size sketches, where exact results would require a full shuffle."""
