"""Sampling and approximate aggregations using mergeable sketches."""
