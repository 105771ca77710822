"""Synthetic labelled sentences for training when no labelled data is available. None of the values is real."""

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.pii.candidates import NEGATIVE_CONTEXT_KEYWORDS, CONTEXT_KEYWORDS

LABELLED_SCHEMA = (
    "text string, personal array<struct<kind: string, start: bigint, end: bigint>>"
)


class _FormatFamily(NamedTuple):
    """A group of value formats for one PII type.

    ``odds`` holds the probability that a value is labelled as PII after a context keyword, in a neutral context, and
    after a negative context keyword.
    """

    kind: str
    odds: tuple[float, float, float]
    formats: tuple[str, ...]


# Each wildcard in a format is replaced with a random character from its set, and "!" with a Luhn check digit.
_WILDCARDS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_lowercase,
}
_ALWAYS = (1, 1, 0.9)
_USUALLY = (1, 0.95, 0.03)
_IF_ANNOUNCED = (0.97, 0.02, 0)
_NEVER = (0, 0, 0)
_FORMAT_FAMILIES = (
    _FormatFamily(
        "email",
        _ALWAYS,
        (
            "?????.??@example.com",
            "???? [at] example [dot] org",
            "??????(at)example.net",
        ),
    ),
    _FormatFamily(
        "ip",
        _ALWAYS,
        ("1##.##.#.1##", "2001:db8::~~~~:~~~", "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~"),
    ),
    _FormatFamily("ip", _NEVER, ("9##.#.####.#", "1#:3#:0#", "~~:~~:~~:~~:~~:~~")),
    _FormatFamily(
        "card",
        _ALWAYS,
        (
            "###############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "37## ###### ####!",
        ),
    ),
    _FormatFamily("card", _IF_ANNOUNCED, ("################", "#### #### #### ####")),
    _FormatFamily(
        "card",
        _NEVER,
        ("##", "19##", "#####", "## ###", "19##-20##", "###.##", "978-#-###-#####-#"),
    ),
    _FormatFamily(
        "phone", _ALWAYS, ("+1 (###) 555-####", "+44 20 7946 0###", "+49 ### #######")
    ),
    _FormatFamily(
        "phone",
        _USUALLY,
        ("(###) 555-####", "###-555-####", "###.555.####", "020 7946 0###"),
    ),
    _FormatFamily("phone", _IF_ANNOUNCED, ("## ### ###", "### ### ###")),
    _FormatFamily("national_id", _USUALLY, ("1##-##-####", "5##-##-####")),
    _FormatFamily(
        "national_id", _IF_ANNOUNCED, ("4########", "2## ## ####", "9##-##-####")
    ),
    _FormatFamily(
        "iban",
        _USUALLY,
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR#########################",
        ),
    ),
    _FormatFamily(
        "birth_date", _IF_ANNOUNCED, ("19##-0#-1#", "1#/0#/19##", "2#.#.20##")
    ),
    _FormatFamily(
        "secret", _ALWAYS, ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31)
    ),
    _FormatFamily(
        "secret",
        _IF_ANNOUNCED,
        ("#" + "~" * 17, "#" + "~" * 39, "#" + "^" * 39, "#" + "*" * 23, "??????##"),
    ),
    _FormatFamily(
        "secret",
        _NEVER,
        (
            "???????",
            "??????????",
            "????-?????-????-20##-??????",
            "/???/?????/???#/????????",
        ),
    ),
)
_KEYWORD_SEPARATORS = (" ", ": ", " is ", "=", ' = "', " number ")


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``[text, personal]``, each with a few words around a value that may or may not be PII."""
    rng = random.Random(seed)
    rows_json = json.dumps(
        [
            _generate_example(rng, _FORMAT_FAMILIES[index % len(_FORMAT_FAMILIES)])
            for index in range(count)
        ]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{LABELLED_SCHEMA}>>"))
    )


def _generate_example(rng: random.Random, family: _FormatFamily) -> dict:
    context_index = rng.randrange(3)
    separator = rng.choice(_KEYWORD_SEPARATORS)
    contexts = (
        rng.choice(CONTEXT_KEYWORDS[family.kind]) + separator,
        rng.choice(["", "note" + separator]),
        rng.choice(NEGATIVE_CONTEXT_KEYWORDS) + separator,
    )
    prefix = _fill_template(rng, "???? ??? ?????? ") + contexts[context_index]
    value = _fill_template(rng, rng.choice(family.formats))
    suffix = '"' * prefix.endswith('"') + _fill_template(
        rng, rng.choice([" ?? ?????", ", ????", "\n"])
    )
    span = {"kind": family.kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {
        "text": prefix + value + suffix,
        "personal": [span] * (rng.random() < family.odds[context_index]),
    }


def _fill_template(rng: random.Random, template: str) -> str:
    value = "".join(
        rng.choice(_WILDCARDS.get(character, character)) for character in template
    )
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    check_digit = (
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )
    return value.replace("!", str(check_digit))
