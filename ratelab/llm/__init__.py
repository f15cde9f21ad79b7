"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or vectors) and the
job ``job(spark, base_dir)`` that applies it to the stored table.  Nothing
else in the package imports this subpackage.
"""
