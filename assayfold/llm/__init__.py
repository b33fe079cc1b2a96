"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

Operators read only the ``doc_id`` and ``text`` columns; other columns may have any name. Operators
that return documents pass them through, overwriting any that share a name with an output column.
"""
