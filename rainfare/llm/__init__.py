"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents (``doc_id``, ``text`` and
whatever other columns there are): a function on DataFrames, and a
``*_from_tables(spark, folder)`` runner over stored tables.
"""
