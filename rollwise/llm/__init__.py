"""Operators for preparing language-model training data.

Each module holds one operator with a general interface on DataFrames;
``queries.py`` applies them to the standard tables.
"""
