"""Small test tables covering many edge cases. All data, including the corrupted text, is synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from linetally.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, make_line_rows

# Byte offset between lines, large enough that a file with only a few lines spans several file splits.
_LINE_BYTES = 1_500_000

_FILES = ["hot.log"] * 4 + [
    "a.log",
    "a.csv",
    "007.log",
    "web_1.log",
    "x y+é%41.log",
    "no-dot",
    "a.b.log",
    "k=v:1.",
]
_IPS = ["10.0.0.1"] * 8 + [
    "",
    " 10.0.0.1",
    "10.0.0.01",
    "256.0.0.1",
    "0.0.0.0",
    "10.0.0.1.",
    "2001:db8::1",
    "hôte_1",
]
_EDGE_CASE_TIMES = [
    # At and near the boundaries of the default time range, on both 12-hour and 24-hour clocks.
    *[
        "2016-09-27 12:10:26",
        "2016-09-27 12:10:27",
        "2016-9-27 16:10:27",
        "2016-09-27 16:10:28",
        "2016-9-27 8:5:3",
    ],
    *["2016-09-27 12:05:00", "2016-09-27 00:10:27", "2016-9-27 012:30:0"],
    # Out-of-range date and time fields.
    *[
        "2016-09-26 24:30:00",
        "2016-08-58 13:00:00",
        "2016-09-31 01:00:00",
        "2015-02-29 01:00:00",
    ],
    *["2016-09-27 13:00:60", "0000-00-00 00:00:00", "9999-99-01 00:00:00"],
    # Nonstandard or malformed formats.
    *[
        "2016-09-27 13:00:00.250",
        " 2016-09-27 13:00:00",
        "2016-09-27  13:00:00",
        "2016-09-27 13:00:00 ",
        "2016-09-27",
    ],
    *[
        "2016-09-27T13:00:00",
        "2016-09-27 13:00:00 +0800",
        "2016-09-27 13:00:00000",
        "２０１６-09-27 13:00:00",
    ],
    *["16-09-27 13:00:00", "oops", ""],
    # Valid timestamps: outliers, calendar or daylight saving transitions, and times just outside the week.
    *[
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:01",
        "1500-03-01 00:00:00",
        "1582-10-10 00:00:00",
    ],
    *[
        "2016-02-29 01:00:00",
        "2016-03-13 02:30:00",
        "2016-03-13 03:00:00",
        "2016-11-06 01:30:00",
    ],
    *["2016-09-23 05:00:00", "2016-10-01 00:00:00"],
]
_EDGE_CASE_LOG_LINES = [
    None,
    "",
    " ",
    "a,b",
    "a,b,",
    "a,b,,,",
    "a,b,,x",
    ",,",
    "ip,page,time",
    "a\tb\t2016-09-27 13:00:00",
]
_EDGE_CASE_COUNTS = [
    "",
    "+2",
    "-7",
    "007",
    "-0",
    " 3",
    "3 ",
    "3.0",
    "+",
    "٣",
    "4,extra",
    "2147483647",
    "2147483648",
]
_EDGE_CASE_COUNTS += [
    "-2147483648",
    "-2147483649",
    "9223372036854775808",
    "-9223372036854775809",
    "0" * 30 + "5",
]
_WORDS = ["ba"] * 6 + [
    "Ba",
    "lo",
    "mi",
    "it's",
    "x_1",
    "café",
    "İt",
    "\N{KELVIN SIGN}9",
    "林石",
    "😀",
    "ｚ",
    "lo,mi",
    "",
]
_WORD_SEPARATORS = [" "] * 8 + [
    "  ",
    "\t",
    "\f",
    "\v",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
]
_EDGE_CASE_PAIRS = [
    None,
    "",
    ",",
    "alone",
    "k,",
    ",only-empty-keys",
    "k,a,b",
    "r1,r1",
    " r1,r2",
    "R1,😀",
    "ｚ,😀",
    "😀,ｚ",
]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    text_rows = _generate_text_lines(rng)
    text_files = sorted({name for name, _, _ in text_rows})
    return {
        "access_log": _generate_log_lines(rng, 900)
        + make_line_rows({"no-hits.log": [None, "# comment", "# comment"]}),
        "log_feed": _generate_feed(rng),
        "log_uploads": _generate_uploads(rng),
        "log_files": list(make_raw_files().items()),
        "count_lines": _generate_count_lines(rng),
        "text_lines": text_rows,
        "pair_lines": _generate_pair_lines(rng),
        "time_ranges": _generate_time_ranges(rng),
        "ip_labels": [
            (f"10.{n % 3}.1.{n}", rng.choice([True, False, None]), n % 5)
            for n in range(30)
        ],
        "text_labels": [
            (name, rng.choice(["sea", "land", "", None]))
            for name in [*text_files[2:], "gone.txt"]
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def make_raw_files() -> dict[str, bytes]:
    bom = "\N{BYTE ORDER MARK}".encode()
    log_line = b"10.0.0.1,/,2016-09-27 13:00:00"
    return {
        "x y+é_1%25.log": bom + b"a\r\nb\rc\n\nd",
        "endings.log": b"\r\r\n\n\r" + log_line + b"\r",
        "packed.log.gz": gzip.compress(bom + log_line + b"\r\n")
        + gzip.compress(log_line + b"\n\n"),
        "invalid": b"\xe9t\xff,/,2016-09-27 13:00:00\rcut \xe6\x9e\n" + log_line,
        "unicode-breaks.": "a\N{LINE SEPARATOR}b\x85\x0b\x0c\n".encode()
        + bom
        + b"kept\n",
        "one-blank-line.log": b"\n",
        "empty.log": b"",
        "empty.log.gz": gzip.compress(b""),
        "_hidden.log": log_line,
        "_k=v": log_line,
        ".hidden.gz": b"not gzip",
    }


def _distribute_across_files(
    rng: random.Random, lines: list[str | None], file_names: list[str] = _FILES
) -> list[tuple]:
    lines_by_file: dict[str, list] = {}
    for line in rng.sample(lines, len(lines)):
        lines_by_file.setdefault(rng.choice(file_names), []).append(line)
    return make_line_rows(lines_by_file, _LINE_BYTES)


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps so that ties and gaps of exactly 1 or 30 minutes are common."""
    day = rng.choice([25, 26, 27, 27, 27, 30])
    half_hours = rng.choice([0, 24, 25, 26, 26, 26, 28, 47])
    return datetime(2016, 9, day) + timedelta(
        seconds=1800 * half_hours + rng.choice([-1, 0, 0, 1, 58, 59, 60, 300])
    )


def _generate_log_lines(rng: random.Random, count: int) -> list[tuple]:
    def random_ip() -> str:
        host_id = int(rng.triangular(0, 25, 0))
        return rng.choice([rng.choice(_IPS), f"10.{host_id % 3}.1.{host_id}"])

    timestamps = _EDGE_CASE_TIMES + [str(_random_timestamp(rng)) for _ in range(count)]
    log_lines = [
        f"{random_ip()},{rng.choice(['/', ''])},{timestamp}{rng.choice(['', '', ',', ',404,0'])}"
        for timestamp in timestamps
    ]
    return _distribute_across_files(rng, log_lines + _EDGE_CASE_LOG_LINES * 2)


def _generate_feed(rng: random.Random) -> list[tuple]:
    collected_at = datetime(2016, 9, 27, 13, 10)
    lines = [
        (*row, collected_at + timedelta(microseconds=rng.choice([-1, 0, 1])))
        for row in _generate_log_lines(rng, 400)
    ]
    deliveries = lines + rng.choices(lines, k=60) + [lines[0]] * 200
    return rng.sample(deliveries, len(deliveries))


def _generate_uploads(rng: random.Random) -> list[tuple]:
    files_by_day = {1: ["hot.log", "a.csv", "007.log"], 2: ["hot.log", "web_1.log"]}
    uploads = [
        (*row, datetime(2016, 10, day))
        for day, file_names in files_by_day.items()
        for row in _generate_log_lines(rng, 80)
        if row[0] in file_names
    ]
    last_uploaded_at = datetime(2016, 10, 3)
    return uploads + [
        ("007.log", 0, "# emptied", last_uploaded_at),
        ("new.log", 0, "10.9.9.9,/,2016-09-27 13:00:00", last_uploaded_at),
    ]


def _generate_count_lines(rng: random.Random) -> list[tuple]:
    counts = _EDGE_CASE_COUNTS * 2 + [str(rng.randrange(4)) for _ in range(150)]
    lines = [
        f"{rng.choice([*_IPS, *[f'10.{n % 3}.1.{n}' for n in range(0, 30, 2)]])},{count}"
        for count in counts
    ]
    # The total fits in int64 but the sum of the first two overflows, so all three must stay in the same source.
    overflow_files = {
        "edge.out": [
            "edge,9223372036854775807",
            "edge,9223372036854775807",
            "edge,-9223372036854775808",
        ]
    }
    file_names = ["a.out-m-00000", "a.out-m-00001", "007.out-m-00000", "no-dot"]
    return _distribute_across_files(
        rng, lines + [None, "", "key-only", "tab\t3", "zero,2", "zero,-2"], file_names
    ) + make_line_rows(overflow_files)


def _generate_text_lines(rng: random.Random) -> list[tuple]:
    def random_word() -> str:
        return rng.choice([rng.choice(_WORDS), f"w{int(rng.expovariate(0.15))}"])

    lines = [
        "".join(
            random_word() + rng.choice(_WORD_SEPARATORS)
            for _ in range(rng.randrange(12))
        )
        + random_word()
        for _ in range(200)
    ]
    return _distribute_across_files(
        rng, lines + [None, "", "   ", " lo  mi ", "ba " * 300]
    ) + make_line_rows({"wordless": [None, "林"]})


def _generate_pair_lines(rng: random.Random) -> list[tuple]:
    dense_edges = [f"r{rng.randrange(25)},r{rng.randrange(25)}" for _ in range(130)]
    hub_edges = [f"r{n},hub" for n in range(40)] + [
        f"fan{n % 4},r{rng.randrange(45)}" for n in range(120)
    ]
    hub_edges += [f"fan0,r{n}" for n in range(60)]
    chain_edges = [f"c{n + 1},c{n}" for n in range(9)] + ["c0,r3", "hub,r0"]
    disconnected_edges = ["p,q", "q,p", "x,y", "y,z", "z,x"]
    return _distribute_across_files(
        rng,
        dense_edges
        + hub_edges
        + chain_edges
        + disconnected_edges
        + ["r1,hub"] * 100
        + _EDGE_CASE_PAIRS,
    )


def _generate_time_ranges(rng: random.Random) -> list[tuple]:
    bounds = [
        (str(_random_timestamp(rng)), str(_random_timestamp(rng))) for _ in range(25)
    ]
    bounds += [
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59"),
        ("1969-12-31 23:59:59", "1970-1-1 0:0:0"),
    ]
    bounds += [("2016-09-27 13:00:00", "2016-09-27 13:00:00")] * 2
    bounds += [
        (None, "2016-09-27 13:00:00"),
        ("2016-09-27", "2016-09-28"),
        ("2016-09-27 00:00:00", "now"),
    ]
    return [(i - 1, *pair) for i, pair in enumerate(bounds)]
