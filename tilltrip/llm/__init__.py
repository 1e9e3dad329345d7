"""Operators that turn a raw text corpus into training data for language models.

Each operator reads the input columns listed in its docstring and ignores all others, even if their
names collide with its internal columns. Filters return the input columns unchanged.
:mod:`tilltrip.llm.jobs` runs each operator on a directory of Parquet tables.
"""
