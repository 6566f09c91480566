"""Text corpus preprocessing for language-model training.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* Null text is treated as an empty string. Rows with a null id are ignored.
* Rows with the same id are treated as duplicates of one document, and each gets that document's result.
* Other columns are never read, regardless of their names.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
Nothing else in :mod:`reviewmart` depends on this package.
"""
