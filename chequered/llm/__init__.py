"""Preparation of training text: cleaning, filtering, deduplication, tokens and shards.

Every operator takes DataFrames and plain arguments; ``queries`` applies them
to a folder of tables.
"""
