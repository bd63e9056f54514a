"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing else in the package depends on this one.

A document is a row with a ``doc_id`` and a ``text``. Unless a function says
otherwise: a null text reads as empty, a null ``doc_id`` as one more id below
all others, repeated rows give repeated results, and rows that share an id but
not a text are judged each by its own text.
"""
