"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, web pages or
vectors; ``jobs`` applies them to the tables in a folder. Nothing else in
the package imports this subpackage.
"""
