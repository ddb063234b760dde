"""Operators that turn a web crawl into training data for language models.

Documents are rows with a long ``doc_id`` and a ``text``; vectors are rows with a long ``vec_id``
and an ``embedding``. Operators that compute metrics return the id plus their own output columns
and ignore all others. Filter operators preserve the input schema. Extra columns can therefore
have any name. Empty input always produces empty output.
"""
