"""Jobs that prepare text and embeddings for training language models.

Each module holds one operator with a general interface and, at its end, the
query that applies it to a whole table.  Nothing else in the library imports
this package.
"""
