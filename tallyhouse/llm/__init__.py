"""Text corpus preprocessing for language model training: filtering, deduplication, sanitisation and tokenisation.

Operators take and return DataFrames. Documents have at least an integer ``doc_id`` and a ``text`` column. The rest
of the library does not depend on this package.
"""
