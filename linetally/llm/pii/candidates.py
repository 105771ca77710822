"""The generators that propose spans, and the features of a proposed span.

All patterns are written so that a search takes time in proportion to the text, and no stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.pii.expressions import let, prefix_scan

# The kinds of personal data, each with words that announce it.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "national_id": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "transfer to"),
    "birth_date": ("born", "birth", "birthday", "dob"),
    "secret": (
        "token",
        "password",
        "passwd",
        "secret",
        "api_key",
        "api key",
        "key",
        "bearer",
    ),
}
PII_TYPES = tuple(CONTEXT_KEYWORDS)
# Words that announce something which only looks personal.
NEGATIVE_CONTEXT_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "version",
    "build",
    "commit",
    "sha1",
    "checksum",
    "part",
    "ticket",
)

_CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(least, most)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_card(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weighted)
    check_sum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(_has_digits(14, 19)(value), check_sum % 10 == 0).otherwise(False)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of ``pattern`` that do not overlap each other.

    Texts without the ``sign`` are not searched. A ``certain`` generator's well-formed matches are personal data
    whatever the model says.
    """

    kind: str
    sign: str
    pattern: str
    well_formed: Callable[[Column], Column]
    certain: bool = False


_PREFILTERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("[") | text.contains("("),
    "assignment": lambda text: text.contains(":") | text.contains("="),
}
_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
# How the access keys of some widely used services begin.
_KEY_PREFIX = r"\A(AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk[-_]|eyJ)"

GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"{_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda _: F.lit(True),
        certain=True,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, certain=True
    ),
    CandidateGenerator(
        "card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card, certain=True
    ),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(10, 15), certain=True
    ),
    CandidateGenerator(
        "email",
        "bracket",
        rf"(?i){_LOCAL_PART} ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
        _matches(r"[A-Za-z]{2}\z"),
    ),
    CandidateGenerator(
        "ip",
        "assignment",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        _matches("::|(:[^:]+){7}"),
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        _has_digits(10, 11),
    ),
    CandidateGenerator(
        "national_id",
        "digit",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _matches(r"\A(?!000|666|9)"),
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _has_digits(12, 32),
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4})(?![0-9])",
        _matches("(19|20)[0-9]{2}"),
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        _matches(_KEY_PREFIX),
    ),
    CandidateGenerator(
        "secret",
        "assignment",
        r"""(?<=[:=] ?["']?)[^\s"':=,;]{6,}+""",
        _matches("[0-9]"),
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """All spans that the generators propose in a text, as structs with their place, context and ``features``."""

    def propose(signs: Column) -> Column:
        proposals = [
            F.when(signs[generator.sign], _generate_spans(text, generator))
            for generator in GENERATORS
        ]
        return F.flatten(F.array_compact(F.array(*proposals)))

    found = let(
        F.struct(*[present(text).alias(sign) for sign, present in _PREFILTERS.items()]),
        propose,
    )
    return F.transform(
        found, lambda span: span.withField("features", _build_span_features(span))
    )


def _generate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """SQL does not tell where matches lie, so their places are added up from their lengths and those of the gaps."""

    def sizes(piece: Column) -> Column:
        """Code points in the high half, bytes in the low."""
        return F.shiftleft(F.length(piece).cast("bigint"), 32) + F.octet_length(piece)

    def located(values: Column, gaps: Column, ends: Column) -> Column:
        def span(value: Column, number: Column) -> Column:
            start = ends[number] - sizes(value)
            end = ends[number]
            before = F.right(gaps[number], F.lit(_CONTEXT_CHARS))
            return F.struct(
                F.shiftright(start, 32).alias("start"),
                F.lit(PII_TYPES.index(generator.kind)).alias("kind"),
                F.shiftright(end, 32).alias("end"),
                start.bitwiseAND(2**32 - 1).alias("start_byte"),
                end.bitwiseAND(2**32 - 1).alias("end_byte"),
                value.alias("value"),
                before.alias("before"),
                F.left(gaps[number + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                generator.well_formed(value).alias("well_formed"),
                F.lit(generator.certain).alias("certain"),
                _has_preceding_keyword(before, CONTEXT_KEYWORDS[generator.kind]).alias(
                    "announced"
                ),
            )

        return F.transform(values, span)

    def with_gaps(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, number: sizes(gaps[number]) + sizes(value)
        )
        return let(
            prefix_scan(steps, lambda first, second: first + second),
            lambda ends: located(values, gaps, ends),
        )

    def with_values(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, generator.pattern), lambda gaps: with_gaps(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_values)


def _has_preceding_keyword(before: Column, cues: tuple[str, ...]) -> Column:
    """Whether one of the cues stands just before, with at most one short word such as "is" or "number" between."""
    return before.rlike(
        rf"(?i)(?<!\p{{L}})({'|'.join(cues)})\W{{0,4}}((is|on|at|me|no|number)\W{{1,4}})?\z"
    )


def _build_span_features(span: Column) -> Column:
    value = span["value"]

    def count(characters: str) -> Column:
        return F.regexp_count(value, F.lit(characters))

    of_format = [
        *[span["kind"] == number for number in range(len(PII_TYPES))],
        span["well_formed"],
        F.length(value),
        *map(count, ("[0-9]", "[a-z]", "[A-Z]", "[G-Zg-z]", " ", "-", r"[^\w -]")),
        F.size(F.array_distinct(F.split(value, ""))),
    ]
    of_context = [
        span["announced"],
        _has_preceding_keyword(span["before"], NEGATIVE_CONTEXT_KEYWORDS),
        span["before"].rlike(r"(\w|\+|[0-9]\)?[ ./-]\(?)\z"),
        span["after"].rlike(r"\A(\w|\)?[ ./-]\(?[0-9])"),
    ]
    return F.array(*[feature.cast("double") for feature in of_format + of_context])
