"""Prepare a text corpus, such as a newsroom's archive, as training data for language models.

Operators read only the ``doc_id`` and ``text`` columns, so other columns can have any name. Null text is
treated as an empty string, and every row is treated as a document, even if its ID is null or duplicated.
"""
