"""Prepare a text corpus for training language models: score, clean, deduplicate, mix and shard.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. It may have extra
columns with arbitrary names. Nothing else in the library depends on this package.
"""
