"""Operators that turn a table of raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding`` columns.
Operators that add columns overwrite only their documented output columns and pass all others
through, regardless of name. Invalid UTF-8 bytes are decoded as the replacement character U+FFFD.

Nothing else in the library depends on this package.
"""
