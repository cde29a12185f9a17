"""Operators that turn a text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns. Scoring and annotation operators return one row
per input row, including duplicates, with the input columns listed in ``keep`` (all by default)
followed by their output columns. An output column replaces any input column of the same name.
"""
