"""Scan a corpus for licenses without a shuffle."""

import tomllib
from collections.abc import Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.licenses.automaton import Template, words_in
from linetally.llm.support.columns import sanitize_text
from linetally.llm.support.tasks import Columns, add_columns

# A match on the license name alone also assigns the label, but is weak evidence.
LICENSE_NAMES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

_MATCHES_TYPE = "array<struct<start: bigint, end: bigint, label: string, mandatory_words: int, by_name: boolean>>"
# A match with this many mandatory words scores 0.5.
_SCORE_HALF_SATURATION = 4


def load_standard_templates() -> list[Template]:
    """Load the license templates bundled with the library."""
    markups_by_label = tomllib.loads(
        resources.files(__package__).joinpath("templates.toml").read_text("utf-8")
    )
    return [
        Template(label, markup)
        for label, markups in markups_by_label.items()
        for markup in markups
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their distinct sorted ``labels``, and a ``score`` from 0 to 1.

    Each match is ``(start, end, label, mandatory_words, by_name)``, with zero-based, end-exclusive word offsets.
    ``LICENSE_NAMES`` are always matched in addition to the templates. The score increases with the largest mandatory
    word count of any match. Null or empty text yields no words, no matches and a score of 0.
    """
    automata = [(Template(label, name), True) for label, name in LICENSE_NAMES.items()]
    automata += [
        (template, False)
        for template in (load_standard_templates() if templates is None else templates)
    ]
    vocabulary = frozenset().union(*[template.required for template, _ in automata])

    def find_matches(words: list[bytes]) -> list[tuple]:
        present_words = vocabulary.intersection(words)
        return sorted(
            (*span, template.label, len(template.mandatory), by_name)
            for template, by_name in automata
            if template.required <= present_words
            for span in template.find(words)
        )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        results = [
            (len(words), find_matches(words))
            for words in map(words_in, batch["text"].cast(pa.binary()).to_pylist())
        ]
        return dict(zip(("n_words", "matches"), map(list, zip(*results))))

    scanned_df = add_columns(
        docs,
        scan_batch,
        f"n_words bigint, matches {_MATCHES_TYPE}",
        text=sanitize_text("text"),
    )
    max_mandatory_words = F.coalesce(F.array_max("matches.mandatory_words"), F.lit(0))
    labels = F.sort_array(F.array_distinct("matches.label"))
    return scanned_df.withColumns(
        {
            "labels": labels,
            "score": max_mandatory_words
            / (max_mandatory_words + _SCORE_HALF_SATURATION),
        }
    )
