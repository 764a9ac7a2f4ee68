"""Operators that prepare a text corpus for training language models.

They score, deduplicate, decontaminate, fingerprint, format and mix whole
tables of documents. Every operator takes and returns DataFrames; ``queries``
holds the ready-made jobs over a folder of tables.
"""
