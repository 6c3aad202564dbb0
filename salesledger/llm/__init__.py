"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`.reports` applies
them to a folder of tables.  Text operators take a table with ``doc_id`` and ``text``
and keep any further columns out of their work, so clashing names cannot disturb them.
"""
