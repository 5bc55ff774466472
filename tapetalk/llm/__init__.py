"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
words are delimited by ASCII whitespace and null text is treated as empty. Operators that add
columns overwrite any input column with the same name.
"""
