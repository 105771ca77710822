"""Line-first cleaning, in built-in functions alone and without a shuffle.

Each line is held against rules for navigation, boilerplate and punctuation, and goes if it fails one. A document is
rejected if it loses too much that way, or if it is too short or repetitive as a whole.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.support.columns import (
    IntermediateColumns,
    sanitize_text,
    split_on_whitespace,
)

RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = "[#*$%&|<>]"
_SEPARATOR = "[|>»›•·]"
_REPEATED_PUNCTUATION = "[!?]{2,}"
_TERMINAL_PUNCTUATION = r"""[.!?…:;。！？]["'”’»)\]]*\s*\z"""
_INNER_SENTENCE_END = r"[.!?] |[。！？]"
# Lines that are nothing but a common menu entry or button.
_MENU_ENTRY = (
    r"(?i)\A\W*(home|menu|search|log ?in|sign (in|up)|next|previous|back to top|read more|share( this)?"
    r"|skip to (main )?content|contact us|about us)\W*\z"
)
# Stock phrases of legal notices, consent banners and placeholders.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|(uses?|accept) cookies"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Thresholds:
    # A line is navigation if it has two separators or more, and one in this many characters.
    chars_per_separator: int = 25
    # A line fails on punctuation with three symbols or more, and one in this many characters; likewise for "!!" or "?!".
    chars_per_symbol: int = 10
    chars_per_outburst: int = 30
    # Up to this length a line can be a notice, and must end like a sentence. A longer one may end mid-sentence.
    short_line_chars: int = 150
    # From this length on, a repeat of an earlier line is boilerplate. Shorter lines recur by chance.
    repeated_line_chars: int = 20
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Add the cleaned text, the figures behind the verdict, and the verdict ``kept``.

    - ``clean_text``: the lines that pass, blank ones included. ``lost_chars``: the characters of the others.
    - ``n_navigation``, ``n_boilerplate``, ``n_punctuation``: lines removed by each rule; a repeat is boilerplate.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in a three-word window that occurs twice or more), all of the uncleaned text.
    - ``base_failed``: too few words, or too many of them repeats. Such a document is never kept.

    A null or empty text has zero of everything and is rejected. A document exactly at a limit is kept.
    """
    steps = IntermediateColumns(docs)
    text = steps.let(sanitize_text("text"))
    words = steps.let(split_on_whitespace(text))
    n_words = steps.let(F.size(words).cast("bigint"))
    word_chars = steps.let(F.length(F.array_join(words, "")))
    n_repeat_words = _count_repeated_words(steps, words)
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )

    lines = steps.let(F.split(text, "\n"))
    worded = steps.let(F.filter(lines, _has_word))
    firsts = steps.let(_deduplicate_lines(lines, limits))
    faults = steps.let(
        F.transform(firsts, lambda line: _first_failed_rule(line, limits))
    )
    passed = steps.let(F.filter(firsts, lambda _, number: faults[number].isNull()))
    clean_text = steps.let(F.array_join(passed, "\n"))
    removed = {rule: F.size(F.filter(faults, _equals(rule))) for rule in RULES}
    removed["boilerplate"] += F.size(lines) - F.size(firsts)

    chars = _count_chars(lines)
    lost_chars = steps.let(chars - _count_chars(passed))
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(worded) - F.size(F.array_distinct(worded)),
        "n_repeat_words": n_repeat_words,
        **{f"n_{rule}": removed[rule] for rule in RULES},
        "lost_chars": lost_chars,
    }
    return steps.finish(
        **{name: value.cast("bigint") for name, value in counts.items()},
        clean_text=clean_text,
        base_failed=base_failed,
        kept=~base_failed & (100 * lost_chars <= limits.max_lost_percent * chars),
    )


def _first_failed_rule(line: Column, limits: Thresholds) -> Column:
    """The first of the rules that a line fails, or null."""
    length = F.length(line)
    short = length <= limits.short_line_chars

    def crowded(pattern: str, least: int, chars_each: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(least), length / chars_each
        )

    sentences = F.right(F.rtrim(line), F.lit(16)).rlike(_TERMINAL_PUNCTUATION) | (
        ~short & line.rlike(_INNER_SENTENCE_END)
    )
    noisy = crowded(_SYMBOL, 3, limits.chars_per_symbol) | crowded(
        _REPEATED_PUNCTUATION, 3, limits.chars_per_outburst
    )
    return (
        F.when(~_has_word(line), None)
        .when(
            crowded(_SEPARATOR, 2, limits.chars_per_separator)
            | (short & line.rlike(_MENU_ENTRY)),
            "navigation",
        )
        .when(short & line.rlike(_BOILERPLATE_NOTICE), "boilerplate")
        .when(~sentences | noisy, "punctuation")
    )


def _deduplicate_lines(lines: Column, limits: Thresholds) -> Column:
    """Drop repeats of long lines. The other lines are told apart by their number, behind a line break."""

    def marked(line: Column, number: Column) -> Column:
        is_long = (F.length(line) >= limits.repeated_line_chars) & _has_word(line)
        return F.when(is_long, line).otherwise(
            F.concat_ws("\n", line, number.cast("string"))
        )

    return F.transform(
        F.array_distinct(F.transform(lines, marked)),
        lambda line: F.substring_index(line, "\n", 1),
    )


def _count_repeated_words(steps: IntermediateColumns, words: Column) -> Column:
    """How many words lie in a repeated window. Sorting brings equal windows together, at any length of text."""

    def window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_get_window_words(words, start)).alias("words"),
            start.alias("start"),
        )

    windows = F.transform(_find_candidate_window_starts(steps, words), window)
    ordered = steps.let(F.sort_array(windows))
    texts = steps.let(ordered["words"])

    def repeated(_: Column, place: Column) -> Column:
        return (texts[place] == F.get(texts, place - 1)) | (
            texts[place] == F.get(texts, place + 1)
        )

    starts = steps.let(F.sort_array(F.filter(ordered["start"], repeated)))
    added = F.transform(
        starts,
        lambda start, place: F.least(
            start - F.get(starts, place - 1), F.lit(_WINDOW_WORDS)
        ),
    )
    return steps.let(
        F.aggregate(added, F.lit(0).cast("bigint"), lambda total, more: total + more)
    )


def _find_candidate_window_starts(steps: IntermediateColumns, words: Column) -> Column:
    """Where the windows start that share a hash with another. Numbers sort far faster than words, and few remain."""
    count = F.size(words) - _WINDOW_WORDS + 1
    places = steps.let(
        F.slice(F.sequence(F.lit(0), F.size(words)), 1, F.greatest(count, F.lit(0)))
    )
    # A key holds a window's hash in its high half and its start in the low.
    keys = steps.let(
        F.sort_array(
            F.transform(
                places,
                lambda at: F.shiftleft(F.xxhash64(*_get_window_words(words, at)), 32)
                + at,
            )
        )
    )
    later = steps.let(
        F.filter(
            places,
            lambda at: F.shiftright(keys[at].bitwiseXOR(F.get(keys, at - 1)), 32) == 0,
        )
    )
    suspects = F.array_union(later, F.transform(later, lambda at: at - 1))
    return F.transform(suspects, lambda at: keys[at].bitwiseAND(2**32 - 1).cast("int"))


def _get_window_words(words: Column, start: Column) -> list[Column]:
    return [words[start], *[words[start + step] for step in range(1, _WINDOW_WORDS)]]


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _equals(value: str) -> Callable[[Column], Column]:
    return lambda element: element == value


def _count_chars(lines: Column) -> Column:
    return F.length(F.array_join(lines, "")).cast("bigint")
