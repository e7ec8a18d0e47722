"""Preparing text corpora for language-model training: filters, deduplication, packing and search.

Each module holds one operator with its own general interface and, beside it, the
job of ``(spark, tables_dir)`` that applies it to a whole table.
"""
