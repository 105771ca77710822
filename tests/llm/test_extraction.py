"""Tests for how article markup affects main text extraction. All pages are synthetic."""

import pytest

from linetally.llm.extraction.main_text import extract_page_text

STORY = [
    f"On day {day} the river rose over the bank, and the people of the town had to carry all that they owned to the "
    "top of the hill. It was not the first time, but it was the worst that any of them had seen in a long life."
    for day in (1, 2)
]
TEASER = "A look at the market and at the people who have kept it open for more than a hundred years."
KEYWORDS = "flood river rain weather storm insurance sandbags pumps boats rescue forecast warning levels"


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("body", ['<div class="content">', "<div>"])
def test_extracts_body_when_title_has_article_markup(body):
    page = f'<h1 class="post-title">Flood</h1>{body}{to_html_paragraphs(STORY)}</div>'
    assert extract_page_text(page).split("\n") == ["Flood", *STORY]


@pytest.mark.parametrize("body", ['<div id="content">', "<div>"])
def test_extracts_body_and_ignores_teaser_cards(body):
    card = (
        f'<article><h2><a href="/market">The market</a></h2><p>{TEASER}</p></article>'
    )
    assert (
        extract_page_text(f"{body}{to_html_paragraphs(STORY)}</div>{card * 3}").split(
            "\n"
        )
        == STORY
    )


def test_keeps_prose_outside_article_tag():
    page = f"<article><h1>Flood</h1><p>{STORY[0]}</p></article><div><p>{STORY[1]}</p></div>"
    assert extract_page_text(page).split("\n") == ["Flood", *STORY]


def test_removes_keyword_list_inside_article_tag():
    assert (
        extract_page_text(
            f"<article>{to_html_paragraphs([STORY[0], KEYWORDS, STORY[1]])}</article>"
        ).split("\n")
        == STORY
    )


@pytest.mark.parametrize(
    ("tag", "text"),
    [
        ("p", "Nobody was hurt."),
        (
            "p",
            "Rzeka wystąpiła z brzegów, więc mieszkańcy miasteczka musieli wynieść cały dobytek pod górę.",
        ),
        (
            "pre",
            "levels = read_gauges(river, since=midnight); warn(town, max(levels) > height(bank))",
        ),
    ],
)
def test_keeps_ambiguous_block_only_inside_article_tag(tag, text):
    block = f"<{tag}>{text}</{tag}>"
    assert (
        extract_page_text(f"<article>{block}</article>"),
        extract_page_text(f"<div>{block}</div>"),
    ) == (text, "")


def test_keeps_article_with_short_lines_alongside_other_prose():
    short_lines = [f"The water stands at step {i}" for i in range(10)]
    page = f"<article>{to_html_paragraphs(short_lines)}</article><nav>Home</nav><div><p>{STORY[0]}</p></div>"
    assert extract_page_text(page).split("\n") == [*short_lines, STORY[0]]
