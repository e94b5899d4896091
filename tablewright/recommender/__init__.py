"""Collaborative filtering on DataFrames with ``userid``, ``movieid`` and ``rating`` columns."""
