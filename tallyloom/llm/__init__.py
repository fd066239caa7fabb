"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, score, tokenise and shard.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""
