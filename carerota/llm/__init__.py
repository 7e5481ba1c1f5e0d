"""Text corpus preprocessing for language model training.

The operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and ignore columns
they do not reference. ``queries`` applies each operator to a directory of tables. Nothing else in
the library depends on this package.
"""
