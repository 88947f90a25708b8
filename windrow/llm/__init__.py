"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator takes a DataFrame and returns it with result columns added. Other columns pass through regardless of
their names, except that a result column overwrites an input column of the same name. Duplicate rows are preserved and
each gets a result. An empty input produces an empty DataFrame with the same output schema.
"""
