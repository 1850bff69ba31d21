"""Operators that prepare a text corpus for training language models.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Each operator reads
only the columns it specifies, so other columns may have any name. Nothing else in the library
depends on this package.
"""
