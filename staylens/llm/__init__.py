"""Operations that turn a crawled corpus into training data for language models.

Each module holds one operator with its own general interface, and one function
``(spark, source_dir)`` that applies it to a folder of corpus tables.
"""
