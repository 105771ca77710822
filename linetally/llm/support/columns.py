"""Column expressions and intermediate columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.rows import with_computed_once


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


class IntermediateColumns:
    """Derives columns from temporary columns that are evaluated once per row and dropped at the end.

    Otherwise Spark may inline an expression into a lambda or filter that uses it and evaluate it repeatedly.
    """

    def __init__(self, df: DataFrame):
        self._df = df
        self._names: list[str] = []

    def name(self, expr: Column) -> str:
        """Add ``expr`` as a temporary column and return its name for use in SQL expressions."""
        self._names.append(unique_column_name(self._df, "step"))
        self._df = with_computed_once(self._df, self._names[-1], expr)
        return self._names[-1]

    def let(self, expr: Column) -> Column:
        """Add ``expr`` as a temporary column and return a reference to it."""
        return F.col(self.name(expr))

    def finish(self, **columns: Column) -> DataFrame:
        """Return the DataFrame with ``columns`` added or replaced and the temporary columns dropped."""
        return self._df.withColumns(columns).drop(*self._names)
