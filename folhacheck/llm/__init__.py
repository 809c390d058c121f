"""Operators that prepare text for training language models.

Each module holds one operator; ``jobs`` applies them to a folder of
tables. Nothing outside this package imports it.
"""
