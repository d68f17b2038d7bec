"""Operators that prepare text corpora for language-model training.

Each module holds one operator on tables of documents (``doc_id``, ``text``,
``lang``, ``source``) or pages. ``jobs`` applies them to the tables of a data
folder. Rows with a NULL text count as empty texts, and other columns of the
input are ignored unless an operator says that it returns them.
"""
