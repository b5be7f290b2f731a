"""Operators that prepare text corpora for model training.

Each module holds one operator with its own general interface; ``queries`` applies them to
whole tables of a folder.  Nothing outside this package imports it.
"""
