"""Operators that turn a raw corpus into training data for language models.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. Offsets are zero-based and measured in code points,
and end offsets are exclusive.
"""
