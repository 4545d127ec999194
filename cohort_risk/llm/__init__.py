"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames: token counting,
nearest vectors, language identification, near and exact duplicates, chat
formatting, toxicity, quality, mixing of sources and packing into sequences.
``jobs`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
