"""Preparing text corpora for training language models.

Each module holds one operator with its own interface, and one job
``job(spark, data_dir)`` that applies it to the whole ``documents`` (or
``embeddings``) table of a folder.
"""
