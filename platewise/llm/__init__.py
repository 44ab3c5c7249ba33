"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a ``run_*(spark, root)`` job that
applies it to the tables in the folder ``root``.
"""
