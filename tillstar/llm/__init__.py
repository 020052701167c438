"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Most take a DataFrame with an integer `doc_id` column and a `text` column, and ignore all other columns regardless of
name. Character-level operations treat invalid UTF-8 bytes as the replacement character.
`queries` applies each operator to a folder of tables.
"""
