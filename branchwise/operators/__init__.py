"""Reusable DataFrame transformations that are independent of input and output paths.

An ``accounts`` argument has one row per non-null ``(campaign, id)``. A ``roster`` argument may be
the same, or a raw table as loaded: if it has a ``row_id`` column, only its current rows are used.
"""
