"""Operators that prepare a large text corpus for training language models.

Each module holds one operator and a query function of ``(spark, data_dir)``
that applies it to a whole table. The rest of the library does not import
this package.
"""
