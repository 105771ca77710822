"""Split an HTML page into text blocks, each categorized by its surrounding markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class BlockCategory(IntEnum):
    """The page section a block belongs to. Elements inherit their parent's category unless their own is higher."""

    PLAIN = 0
    MAIN = 1
    ARTICLE = 2
    # Headers, sidebars and forms. Some sites wrap the whole page in one, so a nested article is still content.
    FRAME = 3
    FURNITURE = 4
    HIDDEN = 5


class Block(NamedTuple):
    text: str
    link_density: float
    zone: BlockCategory
    tag: str
    # ID of the parent element, shared by sibling blocks.
    parent: int
    # ID of the element at which the block's category starts.
    region: int


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Inline elements do not end a block; void elements have no content.
_INLINE_TAGS = _names(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr noscript q rp rt "
    "ruby s samp script select small span strike strong style sub sup svg time tt u var wbr"
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose end tag may be omitted before another element with the same tag.
_IMPLICITLY_CLOSED_TAGS = _names("a dd dt li option td th tr")

# Tags, ARIA roles and class/id keywords that indicate each category.
_CATEGORY_TAGS = {
    BlockCategory.HIDDEN: _names(
        "audio button canvas iframe noscript object script select style svg template textarea title video"
    ),
    BlockCategory.FURNITURE: _names("aside dialog footer menu nav"),
    BlockCategory.FRAME: _names("form header"),
    BlockCategory.ARTICLE: _names("article"),
    BlockCategory.MAIN: _names("main"),
}
_CATEGORY_HINTS = {
    BlockCategory.FURNITURE: _names(
        "ad ads adsense advert adverts advertisement advertising alert alertdialog breadcrumb breadcrumbs comment "
        "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr modal newsletter "
        "notice pager pagination popup promo recommended related replies reply share sharing social sponsor sponsored "
        "subscribe"
    ),
    BlockCategory.FRAME: _names(
        "aside banner header masthead menu nav navbar navigation search side sidebar topbar widget"
    ),
    BlockCategory.ARTICLE: _names("article entry post story"),
    BlockCategory.MAIN: _names("content main"),
}
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"\b(has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    zone: BlockCategory
    # (tag, ID, parent ID) of the innermost block-level element.
    block: tuple[str, int, int]
    region: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", BlockCategory.PLAIN, ("", 0, 0), 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._elements = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if tag not in _INLINE_TAGS and self._open[-1].zone != BlockCategory.HIDDEN:
            self.end_block()
            if tag not in _VOID_TAGS:
                self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (
            tag == "a" or self._open[-1].block[0] == tag
        ):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            self._elements += 1
            block = (
                parent.block
                if tag in _INLINE_TAGS
                else (tag, self._elements, parent.block[1])
            )
            category = self._zone(parent.zone, tag, dict(attrs))
            self._open.append(
                _Element(
                    tag,
                    category,
                    block,
                    parent.region if category == parent.zone else self._elements,
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag not in _INLINE_TAGS and element.zone != BlockCategory.HIDDEN:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].zone != BlockCategory.HIDDEN:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = next(
                element
                for element in reversed(self._open)
                if element.zone != BlockCategory.HIDDEN
            )
            tag, _, parent_id = element.block
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    element.zone,
                    tag,
                    parent_id,
                    element.region,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _zone(
        self, inherited: BlockCategory, tag: str, attributes: dict[str, str | None]
    ) -> BlockCategory:
        from_tag = next(
            (category for category, tags in _CATEGORY_TAGS.items() if tag in tags),
            BlockCategory.PLAIN,
        )
        from_attrs = (
            _infer_category_from_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else BlockCategory.PLAIN
        )
        if tag in _INLINE_TAGS:
            in_code_block = self._open_tags["pre"] or self._open_tags["code"]
            is_hidden = (
                BlockCategory.HIDDEN in (from_tag, from_attrs)
                or from_attrs == BlockCategory.FURNITURE
                and not in_code_block
            )
            return BlockCategory.HIDDEN if is_hidden else inherited
        if (
            from_tag in (BlockCategory.MAIN, BlockCategory.ARTICLE)
            and inherited == BlockCategory.FRAME
        ):
            inherited = BlockCategory.PLAIN
        if (
            inherited == BlockCategory.ARTICLE
            and "header" in f"{tag} {attributes.get('class')}"
            and from_attrs <= BlockCategory.FRAME
        ):
            return inherited
        return max(inherited, from_tag, from_attrs)


def _infer_category_from_attributes(attributes: dict[str, str | None]) -> BlockCategory:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return BlockCategory.HIDDEN
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in _HINT_WORD.findall(_PAGE_MODIFIER_PATTERN.sub("", attribute_text))
    }
    return next(
        (category for category, hints in _CATEGORY_HINTS.items() if words & hints),
        BlockCategory.PLAIN,
    )
