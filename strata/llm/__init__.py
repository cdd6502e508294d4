"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function over DataFrames or columns with its own parameters, and
a ``*_job(spark, tables_dir)`` that applies it to a whole table with production settings.
"""
