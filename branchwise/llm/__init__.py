"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with an integer ``doc_id`` and a string ``text``; null text is treated as
empty. Extra columns may have any name: an operator either ignores them or passes them through,
overwriting any that collide with its output. ``queries`` runs each operator on a data directory.
"""
