"""Word counts, access-log counts and link analysis over line-oriented text, on Spark."""

__version__ = "0.1.0"
