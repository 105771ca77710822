"""Boilerplate removal based on Pomikálek's "Removing boilerplate and duplicate content from web corpora" (2011).

The first pass labels each block by its length, stop-word density and link density. The second pass classifies
undecided blocks, such as short ones, using the labels of their nearest decided neighbours.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.extraction.blocks import Block, BlockCategory, split_blocks
from linetally.llm.support.columns import sanitize_text
from linetally.llm.support.tasks import Columns, add_columns

# The most common function words in English, Spanish, French and German, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with you
    al como con de del el en es la las lo los más no para pero por que se su un una y
    à au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu
    """.split())
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Headings, code blocks, lists and tables need not contain full sentences.
_SHORT_TEXT_TAGS = _HEADINGS | {
    "pre",
    "li",
    "dt",
    "dd",
    "td",
    "th",
    "caption",
    "figcaption",
}
_SENTENCE_END = re.compile(r"[.!?…](?!\w)|[。！？؟۔।]")


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    DOUBTFUL = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one block per line, in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. Malformed
    HTML is parsed on a best-effort basis. A null page, or one with no main content, yields an empty string.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [
                extract_page_text(html, rules) for html in batch["text"].to_pylist()
            ]
        }

    return add_columns(pages, extract_batch, "text string", text=sanitize_text("html"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    Both passes run on every block. Article markup only favours blocks that the first pass left undecided: good blocks
    are always kept and bad blocks are always dropped.
    """
    blocks = split_blocks(html)
    labels = [classify_block(block, rules) for block in blocks]
    keep_mask = _classify_by_context(
        blocks, labels, _find_article_regions(blocks, labels, rules)
    )
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(block: Block, rules: BlockRules) -> Label:
    """Label a block without considering its neighbours (first pass).

    A block with low stop-word density is bad. It is labelled doubtful instead if it contains a sentence, which may be
    in another language, or if its tag does not require full sentences.
    """
    if block.zone >= BlockCategory.FRAME or block.link_density > rules.max_link_density:
        return Label.BAD
    if len(block.text) < rules.long_chars and "©" in block.text:
        return Label.DOUBTFUL
    if len(block.text) < rules.short_chars:
        return Label.SHORT
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return Label.GOOD
    if density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return (
        Label.DOUBTFUL
        if block.tag in _SHORT_TEXT_TAGS or _SENTENCE_END.search(block.text)
        else Label.BAD
    )


def _find_article_regions(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> set[int]:
    """Return the IDs of regions marked up as article or main content.

    Teaser cards use the same markup, so on a page with good blocks a region must contain the title or enough text.
    """
    candidates = [
        block
        for block, label in zip(blocks, labels)
        if label != Label.BAD and block.zone != BlockCategory.PLAIN
    ]
    region_chars: Counter[int] = Counter()
    for block in candidates:
        region_chars[block.region] += len(block.text)
    min_chars = rules.long_chars if Label.GOOD in labels else 0
    return {
        block.region
        for block in candidates
        if block.tag == "h1" or region_chars[block.region] >= min_chars
    }


def _classify_by_context(
    blocks: list[Block], labels: list[Label], article_regions: Container[int]
) -> list[bool]:
    """Return whether to keep each block, resolving undecided blocks from their neighbours (second pass).

    An undecided block is kept between two good blocks; page boundaries count as bad. One good neighbour is enough for
    a near-good block, a sibling of that neighbour, or a heading that precedes it. If a page has no good block, its
    longest near-good block is promoted. Within ``article_regions``, an undecided block is dropped only between two bad
    blocks of the same region. Elsewhere, doubtful blocks count as bad.
    """
    labels = [
        (
            Label.BAD
            if label == Label.DOUBTFUL and block.region not in article_regions
            else label
        )
        for block, label in zip(blocks, labels)
    ]
    near_good = [i for i, label in enumerate(labels) if label == Label.NEAR_GOOD]
    if near_good and Label.GOOD not in labels:
        longest = max(near_good, key=lambda i: len(blocks[i].text))
        labels = [
            Label.GOOD if i == longest else label for i, label in enumerate(labels)
        ]

    def should_keep(block: Block, label: Label, neighbours: tuple[int, int]) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label == Label.GOOD
        good = [i for i in neighbours if i >= 0 and labels[i] == Label.GOOD]
        if block.region in article_regions:
            return bool(good) or any(
                i < 0 or blocks[i].region != block.region for i in neighbours
            )
        min_good = 1 if label == Label.NEAR_GOOD else 2
        is_content_heading = block.tag in _HEADINGS and neighbours[1] in good
        return (
            len(good) >= min_good
            or is_content_heading
            or any(blocks[i].parent == block.parent for i in good)
        )

    return list(
        map(
            should_keep,
            blocks,
            labels,
            _find_decided_neighbours(labels, {Label.GOOD, Label.BAD}),
        )
    )


def _find_decided_neighbours(
    labels: list[Label], decided_labels: Container[Label]
) -> list[tuple[int, int]]:
    """Return the indices of the nearest decided blocks before and after each block, or -1 where there is none."""

    def find_nearest(indices: range) -> list[int]:
        neighbours, last_decided = [], -1
        for i in indices:
            neighbours.append(last_decided)
            last_decided = i if labels[i] in decided_labels else last_decided
        return neighbours

    block_indices = range(len(labels))
    return list(
        zip(find_nearest(block_indices), reversed(find_nearest(block_indices[::-1])))
    )
