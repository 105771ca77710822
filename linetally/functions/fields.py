"""Field parsing for log lines, saved counts, pairs and file names. No format uses quoting or whitespace trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(line: Column, index: int, sep: str = ",") -> Column:
    """Return the field at zero-based ``index``, or null if out of range. ``sep`` is a literal, not a regex."""
    return F.get(F.split(line, _escape_regex(sep), index + 2), index)


def before_first(line: Column, sep: str = ",") -> Column:
    """Return the text before the first separator, or the whole line if there is none."""
    return F.substring_index(line, sep, 1)


def after_first(line: Column, sep: str = ",") -> Column:
    """Return the text after the first separator, including later separators, or an empty string if there is none."""
    return F.substr(line, F.length(before_first(line, sep)) + len(sep) + 1)


def is_short_log_line(line: Column) -> Column:
    """Whether a log line is null or has under three fields, not counting empty ones at its end."""
    return line.isNull() | ~line.rlike("^[^,]*+,[^,]*+,++[^,]")


def is_integer(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign. A cast alone would also accept whitespace."""
    return text.rlike(r"^[+-]?\d+\z")


def to_count(text: Column) -> Column:
    """Parse the text as a bigint, returning null if it is not an integer or overflows 64 bits."""
    return F.when(text.rlike(r"^[+-]?0*\d{1,19}\z"), text.try_cast("bigint"))


def file_stem(name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def is_hidden_file(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def _escape_regex(text: str) -> str:
    if not text:
        raise ValueError("the separator must not be empty")
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)
