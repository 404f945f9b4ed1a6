"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Document operators take a DataFrame with an integer ``doc_id``
and a ``text`` column, and handle null and duplicate IDs consistently: see ``corpus.deduplicate_documents``.
"""
