"""Preparing text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and a
thin query of ``(spark, data_dir)`` that applies it to the ``documents`` or
``conversations`` table.
"""
