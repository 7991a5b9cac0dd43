"""Operators that prepare text, web pages and embeddings as model training data.

Every module holds one operator with a general interface and one function of
``(spark, folder)`` that applies it to a whole table.
"""
