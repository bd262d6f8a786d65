"""Operators that prepare text and embeddings for training language models.

Documents are rows with a long ``doc_id`` and a string ``text``; vectors are rows with a long ``vec_id`` and an
``embedding`` array. Operators read only their documented columns, so additional columns may have any name.
"""
