"""Three line tokenizers. Each returns an array of tokens, or null for a null line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and form feed. Avoid \s because vertical tab is not a delimiter.
_WHITE_SPACE = r"[ \t\n\r\f]"

# The only non-ASCII characters whose lowercase form contains an ASCII letter. The space replaces a combining dot.
_UNICODE_TO_ASCII_LOWERCASE = {
    "\N{KELVIN SIGN}": "k",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i ",
}


def space_tokens(line: Column) -> Column:
    """Split on single spaces, keeping empty tokens except trailing ones. An empty line yields one empty token."""
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def whitespace_tokens(line: Column) -> Column:
    """Split on whitespace, dropping empty tokens and preserving case and punctuation."""
    return F.array_remove(F.split(line, _WHITE_SPACE), "")


def normalized_line(line: Column) -> Column:
    """Lowercase the line and replace each character other than a-z, 0-9 and underscore with a space."""
    for uppercase, lowercase in _UNICODE_TO_ASCII_LOWERCASE.items():
        line = F.replace(line, F.lit(uppercase), F.lit(lowercase))
    # Lowercase last, once only ASCII remains: Spark's lowercasing of non-ASCII text depends on the JVM locale.
    return F.lower(F.regexp_replace(line, r"[^\w ]", " "))


def normalized_words(line: Column) -> Column:
    """Split the lowercased line into tokens consisting of a-z, 0-9 and underscore."""
    return F.array_remove(F.split(normalized_line(line), " "), "")
