"""Operators for preparing language-model training text.

Each module holds one operator; ``queries`` applies them to whole tables of a
table folder.  Nothing outside this package imports it.
"""
