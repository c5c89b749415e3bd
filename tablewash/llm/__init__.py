"""Preparation of language-model training data: filtering, deduplication, counting, packing.

Each module holds one operator with a general interface (DataFrames and column names) and the
named query that applies it to a folder of Parquet tables. Nothing else in the library
imports this package.
"""
