"""A small test corpus of edge cases. All texts, addresses and numbers are synthetic."""

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    f"{a}{b}{c}o" for a in "bdfgklmnprst" for b in "aeiué" for c in "bdfgklmnprst"
]

# Input column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "n_words",
    "kept",
    "spans",
    "score",
    "labels",
    "digest",
    "start",
    "ids",
    "given",
    "rank",
    "_step_0",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate seeded random text with ten words per sentence and five sentences per line."""
    words = random.Random(seed).choices(_VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


BENCHMARK = [
    (2, generate_prose(100, 30)),
    (10, generate_prose(100, 30)),
    (3, "Tiny quiz ITEM?"),
    (4, None),
    (5, "?!"),
]
PII_TEXT = "Write 😀 to jo.doe@example.com or call +1 (202) 555-0143 from 192.0.2.7 about card 4111 1111 1111 1111 now."

DOCUMENTS = [
    *[(doc_id, generate_prose(doc_id, 100 + 40 * doc_id)) for doc_id in range(1, 9)],
    (8, generate_prose(8, 420)),
    (20, generate_prose(1, 140)),
    (21, replace_words(generate_prose(2, 180), 20, 40, 60)),
    (22, replace_words(generate_prose(2, 180), 20, 40, 60, 80, 110, 130, 160)),
    (23, replace_words(generate_prose(3, 220), *range(5, 200, 12))),
    (30, f"{generate_prose(30, 80)}\n{generate_prose(100, 20)}"),
    (31, f"{generate_prose(31, 80)}\nA tiny, quiz; item."),
    (32, f"{generate_prose(32, 80)}\n{generate_prose(100, 9)}"),
    (40, f"{generate_prose(40, 80)}\n{PII_TEXT}"),
    (
        41,
        "1.2.3.4.5 256.1.1.1 0001.2.3.4 4111111111111112 +12 34 a@b a@b.c@d.ef +4111 1111 1111 1111 x@1.2.3.4",
    ),
    (
        50,
        "MIT license, mit-LICENSE; the GNU General\nPublic License. Apache licenses, Apache License",
    ),
    (60, f"Home | News | Sport\n{generate_prose(60, 100)}\nAll rights reserved."),
    (61, "buy it now " * 40),
    (62, "a #$% <b>\n \na #$% <b>\n \nÉTÉ été\x0bİ K\r\n漢字 😀 <|endoftext|>"),
    (70, generate_prose(70, 12_000) + "\n" + generate_prose(70, 30)),
    (80, None),
    (81, ""),
    (82, " \t\n"),
    (83, "Two words"),
    (84, "two\tWORDS"),
    (2**40, generate_prose(90, 60)),
    (None, generate_prose(91, 60)),
]

ARTICLE = [
    "The river rose in the night, and by the morning it had covered all of the fields that lie to the south of the town,"
    " so that the people who live there had to leave their homes & wait on the hill for it to fall again.",
    "It did not.",
    "When the boats came at last, there was no more than a day of food for the children, and it was clear to all of them"
    " that they would not be able to go back to the valley before the end of the winter or even the spring.",
]
PAGE = f"""<html><head><title>News</title><style>p {{ color: red }}</style><script>let a = "<p>no</p>";</script></head>
<body><nav><a href="/">Home</a> <a href="/news">News</a></nav><div><p>{ARTICLE[0].replace("&", "&amp;")}</p>
<p>It <b>did</b>\n   not.</p><!-- <p>hidden</p> --><p>{ARTICLE[2]}</div>
<div class="comments"><p>{ARTICLE[0]}</p></div><footer>All rights reserved.</footer></body></html>"""
PAGES = [
    (1, "a", PAGE),
    (1, "a", PAGE),
    (2, None, None),
    (3, "c", ""),
    (None, "d", "<p><<a href="),
]


def write_tables(
    output_dir: Path, documents: list[tuple], benchmark: list[tuple], pages: list[tuple]
) -> str:
    def write_table(name: str, rows: list[tuple], columns: list[str]) -> None:
        schema = pa.schema(
            [(columns[0], pa.int64())]
            + [(column, pa.string()) for column in columns[1:] + CONFLICTING_COLUMNS]
        )
        records = [
            dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "as given")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    write_table("documents", documents, ["doc_id", "text"])
    write_table("benchmark", benchmark, ["item_id", "text"])
    write_table("pages", pages, ["page_id", "url", "html"])
    return str(output_dir)
