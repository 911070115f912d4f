"""Operators that prepare text and vectors for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each of
them to the tables of a snapshot folder.  Nothing else in the library imports this
subpackage.
"""
