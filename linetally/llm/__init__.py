"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Inputs need a ``text`` column, plus an integer ``doc_id`` where rows are compared or ordered. Null text is treated as
empty, and empty input produces empty output. Operators that add columns preserve all rows, including duplicates, and
all other columns; an existing column with the same name as an added one is overwritten.
"""
