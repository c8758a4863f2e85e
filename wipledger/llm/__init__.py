"""Preparing text corpora for training language models: duplicates, personal data, quality, mixing and sharding.

The operators take and return DataFrames and work on whole texts. Nothing else in the library depends on them.
"""
