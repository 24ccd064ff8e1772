"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its own general interface; :mod:`.queries`
applies them to the ``documents``, ``pages``, ``embeddings`` and ``benchmark``
tables.  Nothing else in the library imports this package.
"""
