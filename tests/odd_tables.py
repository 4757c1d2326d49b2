"""Small tables of edge-case rows. All test data is synthetic, including the corrupt files."""

import gzip
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.runtime.tasks import to_struct_type
from tallymill.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, 22, tzinfo=UTC)
BOM = "\ufeff"

KEYS = [
    *[
        None,
        "",
        "k" * 64,
        "k" * 65,
        "é" * 32,
        "é" * 33,
        "007",
        "7",
        "null",
        "NULL",
        ".",
        "..",
    ],
    *[
        "a/b",
        "a%2Fb",
        "../up",
        "_a",
        ".a",
        "a b",
        "a+b",
        "a*",
        "[a]",
        "{a,b}",
        "a:b",
        "a=b",
        "~",
    ],
    *[
        "a\tb",
        "a\nb",
        "a\\b",
        "a\x00b",
        "re\u0301mu",
        "rému",
        "🌿",
        "ｚ",
        "x-r1.txt",
        " ",
        "%",
    ],
]
VALUES = [
    *[
        None,
        "",
        " ",
        "#begin",
        "#end",
        "two\nlines",
        "\n",
        "ends\n",
        "cr\r",
        "a\r\nb",
        "a,b",
    ],
    *[f"{BOM}marked", "nul\x00", "\x85\u2028", "🌿", "ｚ", "long " * 3_000],
]
LINES = [
    *[
        None,
        "",
        "   ",
        "\t",
        "\x00",
        "\x7f",
        "\xa0",
        "\x85",
        "\u2028",
        "\u3000",
        "123 !!",
        "\r",
    ],
    *[
        "'tis don't ''",
        "The the THE",
        "café cafe\u0301 CAFÉ naïve",
        "a-b_c1d",
        ", lead trail ,",
    ],
    *[
        "a a'b ab",
        "one",
        "two",
        "first\nsecond",
        f"{BOM}marked",
        "ends with cr\r",
        "it’s IT'S",
    ],
    *[
        "ΟΔΟΣ οδος İstanbul STRAẞE J\u030c 日本語 🌿",
        "x" * 400,
        "x" * 399 + "y",
        "y" + "x" * 399,
    ],
    *[
        "letter better bitter butter Butter matter",
        "loop loop loop",
        "ping pong ping pong",
    ],
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table in SCHEMAS as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(to_struct_type(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "text_lines": _add_duplicates(rng, _make_text_lines(rng)),
        "text_genres": [
            (text_id, [None, "ode", "saga"][text_id % 3]) for text_id in range(-5, 30)
        ],
        "text_files": _make_text_files(),
        "inline_lines": list(
            enumerate(["Better BUTTER, butter ", "", "absent one", "a"], 1)
        ),
        "archived_counts": _add_duplicates(rng, _make_archived_counts()),
        "keyed_pairs": _add_duplicates(rng, _make_keyed_pairs(rng)),
        "keyed_groups": _make_keyed_groups(rng),
        "person_sales": _add_duplicates(rng, _generate_person_sales(rng)),
        "writer_results": _add_duplicates(rng, _build_writer_results()),
        "staged_files": [
            (name, len(name) - 1, START) for name in ["a", "bb", "cc", "stray", "Bb"]
        ],
        "number_ranges": [
            (i, *bounds) for i, bounds in enumerate(_build_range_cases())
        ],
        "documents": [
            (doc_id, text, "en", "test", 0) for doc_id, text in enumerate(LINES * 2)
        ],
    }


def _timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate random rows, repeat the last until it is about a third of the data, and shuffle."""
    duplicates = rng.choices(rows, k=len(rows) // 5) + rows[-1:] * (len(rows) * 3 // 5)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _make_text_lines(rng: random.Random) -> list[tuple]:
    common_words = "the of to sea arms better butter mind".split()
    random_lines = [
        " ".join(rng.choices(common_words, k=rng.randint(1, 4))) for _ in range(90)
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    rows = [(-5, 2, "inbox", 1, "sea " * 5, epoch, epoch - timedelta(hours=2))]
    for line_id, line in enumerate(LINES * 2 + random_lines, -3):
        text_id = rng.choice([1, rng.randint(-5, 15)])
        folder = rng.choice(["inbox", "Inbox", rng.choice(KEYS[:14])])
        offset_minutes = rng.randrange(4) ** 2 * 1_440 + rng.randrange(12) * 15
        received_at = _timestamp_at(
            offset_minutes + rng.choice([-20, 0, 1, 180, 180.001, 3_000])
        )
        written_at = None if line_id % 11 == 0 else _timestamp_at(offset_minutes)
        rows.append(
            (line_id, text_id, folder, rng.randint(1, 9), line, written_at, received_at)
        )
    return rows


def _make_text_files() -> list[tuple]:
    compressed = gzip.compress(b"packed words\r\n\r\nend")
    uploads = [
        ("a/mixed.txt", b"a\nb\r\nc\rd\n\ne"),
        ("a/marked [1].txt", f"{BOM}{BOM}x\n{BOM}y\n".encode()),
        ("a/only mark.txt", BOM.encode()),
        ("a/half mark.txt", BOM.encode()[:2]),
        ("a/bad%20.txt", b"ab\xffcd \xe2\x82\n\xed\xa0\x80 caf\xe9"),
        ("a/controls.txt", b"\x00\n\x0b\x0c\n \t\r\r\n\x7f\n\xc2\x85\xe2\x80\xa8\n\n"),
        ("a/empty.txt", b""),
        ("a/empty.gz", b""),
        ("a/nothing.gz", gzip.compress(b"")),
        ("a/_hidden.txt", b"hidden"),
        ("a/.hidden.gz", b"hidden"),
        ("_a/.b/visible", b"visible words"),
        ("a/whole.gz", compressed),
        ("a/members.gz", gzip.compress(f"{BOM}spl".encode()) + gzip.compress(b"it\n")),
        ("a/cut.gz", compressed[:-3]),
        ("a/cut second.gz", compressed + compressed[:15]),
        ("a/plain.gz", b"not packed"),
        ("a/upper.GZ", b"not packed either"),
        ("a/other.bz2", b"nor this"),
        ("b/edited.txt", b"old words words"),
        ("b/deleted.txt", b"doomed words"),
        ("b/same.txt", b"steady words"),
        ("b/spoilt.gz", gzip.compress(b"spoilt words")),
    ]
    updates = [
        ("b/edited.txt", b"tied loser"),
        ("b/edited.txt", b"new words"),
        ("b/deleted.txt", None),
        ("b/never there.txt", None),
        ("b/same.txt", b"steady words"),
        ("b/spoilt.gz", compressed[:12]),
    ]
    rows = [
        (100 - i, path, _timestamp_at(i % 7), content)
        for i, (path, content) in enumerate(uploads)
    ]
    return rows + [
        (i - 2, path, _timestamp_at(60), content)
        for i, (path, content) in enumerate(updates)
    ]


def _make_archived_counts() -> list[tuple]:
    lines = [
        *[
            None,
            "",
            "the: -1",
            "the: +1",
            "the:  1",
            "the: 1 ",
            " the: 1",
            "the: 1\n",
            "the: ",
        ],
        *[
            "the: 1\r\r",
            "the: 1\r\n",
            "thé: 1",
            "the: ١",
            ": 1",
            "the: " + "9" * 16,
            "a: 1a: 1",
        ],
        *[
            "the: " + "9" * 15,
            "the: 007\r",
            "The: 2",
            "zero: 0",
            "sea: 0",
            "'': 3",
            "gone: 5",
        ],
    ]
    return [
        (run_id, 0, i, line)
        for run_id in (1, 2)
        for i, line in enumerate(lines[run_id:], 1)
    ]


def _make_keyed_pairs(rng: random.Random) -> list[tuple]:
    pairs = [(key, rng.choice(VALUES)) for key in KEYS * 2]
    pairs += [
        ("void", None),
        ("marked", f"{BOM}first"),
        *(("hot", value) for value in VALUES * 3),
    ]
    pairs.append(("hot", "copied\nvalue"))
    timestamps = [
        None,
        *(
            _timestamp_at(minutes)
            for minutes in (0, 30, 60.001, 90, 120, 150, 175, 500)
        ),
    ]
    return [
        (pair_id, rng.choice([-1, 2, 10]), *pair, rng.choice(timestamps))
        for pair_id, pair in enumerate(pairs)
    ]


def _make_keyed_groups(rng: random.Random) -> list[tuple]:
    groups = [(key, rng.choices(VALUES, k=rng.randrange(4))) for key in KEYS * 2]
    groups += [
        ("bare", None),
        ("bare", []),
        ("bare", [None]),
        (None, None),
        ("hot", VALUES * 9),
    ]
    return [(i, *group) for i, group in enumerate(groups)]


def _generate_person_sales(rng: random.Random) -> list[tuple]:
    persons = [None, "", "ann", "Ann", "ann ", "🌿", "ｚ", "two\nlines", "# total"]
    amounts = [None, 0.0, -0.0, 0.1, 0.2, -0.3, 19.99, -19.99, 12_345_678.9]
    sales = [
        (rng.randrange(70), rng.choice(persons), rng.choice(amounts))
        for _ in range(150)
    ]
    sales += [(70, "nan", math.nan), (71, "both", math.inf), (72, "both", -math.inf)]
    sales += [
        (73, "rich", math.inf),
        (73, "rich", 1.0),
        (74, "idle", None),
        (75, "even", 0.1),
    ]
    timestamps = [None, _timestamp_at(0), _timestamp_at(119.999), _timestamp_at(120)]
    return [
        (*sale, rng.choice(timestamps), _timestamp_at(rng.randrange(5)))
        for sale in sales
    ]


def _build_writer_results() -> list[tuple]:
    reports = [
        (1, "out", "txt", [("2x", "a", "1"), ("x", "bb", "12"), ("x", "bb", "12")]),
        (
            2,
            "out",
            ".txt",
            [("x", "cc", "12"), None, (None, "lost", "k"), ("u", None, None)],
        ),
        (3, "out", None, None),
        (3, "out", "", []),
        (4, "", "", [("u", "", "")]),
    ]
    return [(i, *report[:3], START, report[3]) for i, report in enumerate(reports)]


def _build_range_cases() -> list[tuple]:
    max_long = 2**63 - 1
    return [
        *[
            (0, 10, None, None),
            (0, 10, 3, 0),
            (10, 0, -4, -1),
            (5, 5, 1, 2),
            (0, 9, 0, 1),
        ],
        *[
            (0, 9, -1, 1),
            (9, 0, 1, 1),
            (-5, 5, 100, 64),
            (0, 70_000, 1, 1),
            (0, 3, 1, 2**31 - 1),
        ],
        *[
            (2**62 - 2, 2**62 + 2, 1, 3),
            (-(2**62) + 1, -(2**62) - 3, -1, 3),
            (max_long - 5, max_long, 2, 1),
        ],
    ]
