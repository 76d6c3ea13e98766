"""Operators that turn a table of documents into training data.

Each module holds one operator; ``queries`` applies them to the ``documents``
table of a data folder. Nothing else in the library imports this subpackage.
"""
