"""Operators for preparing language-model training text.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them with
production parameters to the tables of a folder.  Nothing else in the library imports this package.
"""
