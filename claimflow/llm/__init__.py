"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``text`` column and, for operators that compare documents, an integer ``doc_id``.
Text offsets are zero-based and measured in code points, and a span's ``end`` is exclusive.
"""
