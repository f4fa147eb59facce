"""Generate tables of edge-case values. All data, including the corrupt text, is synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from titlebook.schemas import INT, LONG, STRING, TIMESTAMP, table_schema
from titlebook.sources.tables import DECLARED_SCHEMAS

TABLE_SCHEMAS = DECLARED_SCHEMAS | {
    "documents": table_schema(doc_id=LONG, text=STRING),
    "orders": table_schema(o_custkey=LONG, o_orderdate=TIMESTAMP),
    "customer": table_schema(c_custkey=LONG, c_nationkey=INT),
    "nation": table_schema(n_nationkey=INT, n_name=STRING, n_regionkey=INT),
}

PLAIN_NAMES = [
    "a",
    "b",
    "A",
    "Old",
    "Older",
    "Loop",
    "Pool",
    "Self",
    "Both",
    "Orvane Herons",
]
WHITESPACE_NAMES = [
    "",
    " ",
    " a",
    "a ",
    "a b",
    "a  7",
    "a\t7",
    "a\u2028",
    "a\x85",
    "\x00",
]
UNICODE_NAMES = ["é", "e\u0301", "Ｚ队", "\U00020bb7队", "芜泽灯塔队"]
SPECIAL_CHAR_NAMES = ['"a"', 'a"b', "\\", "\\N", "#a", "%s", "null"]
NAMES = PLAIN_NAMES * 2 + WHITESPACE_NAMES + UNICODE_NAMES + SPECIAL_CHAR_NAMES
TYPED_NAMES = [*NAMES, None, None, "a,E", "a\nb", "a\r\nb", "a\rb"]

SEASONS = [
    None,
    -(2**31),
    -1,
    0,
    *range(1967, 1975),
    *range(1967, 1975),
    2015,
    2**31 - 1,
]
VALID_INT_STRINGS = [
    "1969",
    "1970",
    "1971",
    "+1970",
    "000000001970",
    "-0",
    "-1",
    "2147483647",
]
INVALID_INT_STRINGS = [
    "",
    "+",
    " 1970",
    "1970 ",
    "1970\x7f",
    "1970.0",
    "1e3",
    "2147483648",
    "１９７０",
]
VALID_DATES = ["6.1-6.9", "12.30-1.2", "06.01-6.1"]
DATES = [*VALID_DATES, None, "", "2.29-3.1", "0.1-1.1", "13.1-1.1", "6.1-6.9\n"]
SCORES = [None, "", "4-0", "4-1", "4-2", "4-3", "4-4", "4-0 "]
PLAYERS = [None, "", "Kim", "kim", "Lee", "E", "x" * 5000]
TAGS = ["E", "E", "W", "W", "", "X", "e", "W "]
BATCHES = [-1, 2, 10]

ALIASES = {
    "Older": "Old",
    "Old": "a",
    "A": "a",
    "Loop": "Pool",
    "Pool": "Loop",
    "b": "Pool",
    "Self": "Self",
    "Unused": "a  7",
    "é": " a",
    "Unseen": "Unheard",
}
MEMBERS = [
    *[
        (team, "E", 0)
        for team in ["a", "a", "Both", "", "Older", "\U00020bb7队", "Ｚ队"]
    ],
    *[(team, "W", 1) for team in ["Both", "Pool", " a", "a b", "Self", "a\t7"]],
    ("a", "W", -1),
    ("a b", "Central", 0),
    ("null", "Central", 0),
]


def _random_result(rng: random.Random) -> tuple:
    field_choices = [
        range(1, 6),
        SEASONS,
        DATES,
        TYPED_NAMES,
        SCORES,
        TYPED_NAMES,
        PLAYERS,
    ]
    return tuple(rng.choice(choices) for choices in field_choices)


def random_csv_line(rng: random.Random, expected_fields: int = 6) -> str:
    int_strings = VALID_INT_STRINGS * 6 + INVALID_INT_STRINGS
    field_choices = [
        int_strings,
        ["", "d"],
        NAMES,
        ["", "s"],
        NAMES,
        ["", "m", "E"],
        TAGS,
        ["", "extra"],
    ]
    num_fields = rng.choice([expected_fields] * 12 + [*range(9)])
    return ",".join(
        rng.choice(choices) for choices in field_choices[:num_fields]
    ) + rng.choice(["", "", ",,"])


def _random_count_file(rng: random.Random, file_id: int) -> tuple:
    name = rng.choice(
        ["part-r-00000", "part-r-00002", "areaWest.txt", "noArea.txt", "other"]
    )
    separator, terminator = ("  ", "\n ") if name.endswith(".txt") else ("\t", "\n")
    counts = ["1", "0", "007", "9999999999", "10000000000", "-1", "x", "", "1\r", "1 "]
    records = [
        rng.choice([*NAMES, "a\nb"])
        + rng.choice(["", ",E", ",W", ",", ",X", ",E,W", ",,E"])
        + rng.choice([separator] * 5 + ["", " "])
        + rng.choice(counts[:4] * 3 + counts)
        for _ in range(rng.choice([0, 1, 30]))
    ]
    return (
        file_id,
        1,
        name,
        terminator.join(records) + rng.choice(["", terminator, terminator * 2, "\n"]),
    )


def _random_upload(rng: random.Random, file_id: int) -> tuple:
    lines = [random_csv_line(rng) for _ in range(rng.choice([0, 1, 2, 20]))]
    text = "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines)
    content = (
        rng.choice(["", "\ufeff"]) + text + rng.choice(["", "1,d,a,s,b"])
    ).encode()
    if file_id % 2:
        return file_id, "same name.csv.gz", gzip.compress(content)
    return file_id, "_same/name.csv", content


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    midnight = datetime(2025, 3, 9)
    timestamps = [
        midnight + timedelta(microseconds=offset)
        for offset in (-1, 0, 1, 9 * 10**9, 10**12)
    ]
    corrections = [
        (
            correction_id,
            rng.randrange(350, 420),
            rng.choice(BATCHES),
            rng.choice(timestamps),
        )
        + rng.choice([(True, *[None] * 7), (False, *_random_result(rng))])
        for correction_id in range(150)
    ]
    lines = [
        (
            line_id,
            rng.randrange(3),
            rng.choice(BATCHES),
            rng.choice([None, *timestamps]),
            line,
        )
        for line_id, line in enumerate([random_csv_line(rng) for _ in range(200)] * 2)
    ]
    count_files = [_random_count_file(rng, file_id) for file_id in range(40)]
    order_times = [None, datetime(1996, 12, 31, 23, 59), datetime(1997, 1, 1)]
    return {
        "finals": [(result_id, *_random_result(rng)) for result_id in range(400)],
        "result_corrections": corrections + corrections[::3],
        "result_lines": lines + lines[::5],
        "result_files": [_random_upload(rng, file_id) for file_id in range(-5, 40)],
        "tagged_lines": [(line_id, random_csv_line(rng, 7)) for line_id in range(400)],
        "count_files": count_files + count_files[::4],
        "team_aliases": list(ALIASES.items()),
        "conference_members": MEMBERS,
        "documents": list(
            enumerate([None, "", " a\tb\r\nA\fa ", "a\u00a0b\x0ba", *NAMES])
        ),
        "orders": [
            (rng.choice([None, *range(32)]), rng.choice(order_times)) for _ in lines
        ],
        "customer": [(30, None), *[(key, key) for key in range(30)]],
        "nation": [
            (25, None, 0),
            *[(key, f"NATION_{key}", key % 5) for key in range(25)],
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables without rows are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
