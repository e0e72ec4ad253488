"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a thin
function ``(spark, root)`` that applies it to a whole named table under ``root``.
"""
