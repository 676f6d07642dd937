"""Operators that prepare document collections for language-model training.

Each module holds one operator with its own parameters and, at the end, a job of
``(spark, tables_dir)`` that applies it to the whole ``documents`` table.
"""
