"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface; ``replika.llm.jobs`` applies them to the
tables of a folder. Nothing else in the library depends on this subpackage.
"""
