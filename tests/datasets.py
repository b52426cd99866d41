"""Builders for test data folders and CSV dumps. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from screentally.model import KNOWN_GENRES, SOURCE_FILES

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_RAW_SCHEMAS = {
    name: [
        ("line_no", pa.int64()),
        *((field.column, _ARROW_TYPES[field.type]) for field in source.fields),
    ]
    for name, source in SOURCE_FILES.items()
}
SCHEMAS = {
    **{f"raw_{name}": fields for name, fields in _RAW_SCHEMAS.items()},
    **{
        f"weekly_{name}": [*_RAW_SCHEMAS[name], ("delivered_at", pa.timestamp("us"))]
        for name in ("ratings", "movies")
    },
    "csv_records": [
        ("line_no", pa.int64()),
        ("file_name", pa.string()),
        ("csv_text", pa.string()),
    ],
}

NAN = float("nan")
INT64_MAX = 2**63 - 1
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

EDGE_CASE_YEARS = [
    " (1888)",
    " (1887)",
    "(2030) ",
    " (2031)",
    " (1984) (1956)",
    " (2007-2013)",
    " (١٩٩٩)",
    "",
]
EDGE_CASE_RELEVANCES = [None, NAN, -0.0, 1.0, 1.01, 0.123456785, 0.8]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "null",
    "\u3000padded\t",
    "a,b",
    'say "hi"',
    '"',
    '"quoted"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\nstarts with a break",
    'fake record\n1,2,"x",3\nend',
    "blank\n\nline",
    "Ünïcode 🍿",
    "e\u0301",
    "é",
    "#hash",
    "nul\0, byte",
    "x" * 500,
    "🍿" * 500,
    "y" * 501,
]


def numbered(*rows: tuple) -> list[tuple]:
    """Prepend a 1-based line number to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write every table of a data folder as Parquet; omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", fields, tables.get(name, []))
    return str(folder)


def write_table(path: Path, fields: list[tuple], rows: list[tuple]) -> None:
    schema = pa.schema(fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_csv_dump(data_dir: str, folder: Path) -> str:
    """Export a data folder's raw tables as six plain CSV files using Python's ``csv`` module."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, source in SOURCE_FILES.items():
        table = (
            pq.read_table(f"{data_dir}/raw_{name}.parquet")
            .sort_by("line_no")
            .select(source.columns)
        )
        with open(folder / source.file_name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [source.header, *(row.values() for row in table.to_pylist())]
            )
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with 64-bit ids, extreme timestamps, hot keys, dirty data, and sparse, unordered line numbers."""
    rng = random.Random(seed)
    movies = [INT64_MAX, INT64_MAX - 1, -INT64_MAX - 1, 0, -7, *range(1, 56)]
    users = [INT64_MAX, -INT64_MAX - 1, *range(70)]
    genome_tag_ids = [INT64_MAX, *range(11)]

    def pick(values: list, *edge_cases, hot_key_rate: float = 0.0):
        if edge_cases and rng.random() < 0.06:
            return rng.choice(edge_cases)
        return (
            values[0]
            if rng.random() < hot_key_rate
            else values[int(len(values) * rng.random() ** 2)]
        )

    def make_movie_row(movie_id):
        name = pick([f"Film {n}" for n in range(40)], "FILM 1", "film 2")
        year_suffix = rng.choice(EDGE_CASE_YEARS)
        title = (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.3
            else name + rng.choice([" (1999)", " (2004)", year_suffix])
        )
        genres = [
            pick(list(KNOWN_GENRES), " War ", "comedy", "", "Noir")
            for _ in range(rng.randint(1, 4))
        ]
        return movie_id, title, pick(["|".join(genres)], None, " ", "NA", "Noir")

    def make_event(timestamps: list, movie_ids: list):
        epoch_s = pick(
            timestamps,
            None,
            0,
            -1,
            FIRST_SECOND,
            FIRST_SECOND - 1,
            LAST_SECOND,
            LAST_SECOND + 1,
            INT64_MAX,
            -INT64_MAX,
        )
        return (
            pick(users, None, hot_key_rate=0.3),
            pick(movie_ids, None, 999, hot_key_rate=0.3),
            epoch_s,
        )

    def make_rating_row(timestamps: list, movie_ids: list = movies):
        user, movie, epoch_s = make_event(timestamps, movie_ids)
        rating = pick(
            [5.0, 4.0, 4.5, 3.0, 3.5, 2.0, 1.0, 0.5],
            None,
            NAN,
            0.49,
            5.04,
            3.25,
            1.15,
            4.95,
            1e300,
            -0.0,
        )
        return user, movie, rating, epoch_s

    def make_tag_row(timestamps: list):
        user, movie, epoch_s = make_event(timestamps, movies)
        tag = (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else pick(["Funny", "funny", " FUNNY", "trait 1", "Trait 2"])
        )
        return user, movie, tag, epoch_s

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )

    def add_random_line_nos(rows: list[tuple]) -> list[tuple]:
        line_nos = {
            rng.choice([-(2**62), 0, 2**41, 2**62]) + rng.randrange(2**20)
            for _ in range(2 * len(rows))
        }
        return [
            (line_no, *row)
            for line_no, row in zip(rng.sample(sorted(line_nos), len(rows)), rows)
        ]

    offsets = (0, 1, 1_800, 3_600, 3_601, 5_401, 86_399)
    timestamps = [
        start + offset
        for start in range(1_547_553_600 - 10**8, 1_710_000_000, 10**7)
        for offset in offsets
    ]
    ratings = [make_rating_row(timestamps) for _ in range(6_000)]

    weekly_ratings, weekly_movies = [], []
    for week in range(4):
        delivered_at = datetime(2024, 3, 17, microsecond=week) + timedelta(weeks=week)
        now = 1_710_633_600 + week * 604_800
        recent = [
            now - days * 86_400 + offset
            for days in (1, 7, 8, 14, 15)
            for offset in offsets
        ]
        batch = [
            make_rating_row(recent, [*movies[:20], 100, 101, 102, 103])
            for _ in range(300)
        ] + rng.sample(ratings, 20)
        weekly_ratings += [(*row, delivered_at) for row in batch]
        changed_movie_ids = [100 + week, None, *rng.choices(movies, k=8)]
        weekly_movies += [
            (*make_movie_row(movie), delivered_at) for movie in changed_movie_ids
        ]
    weekly_ratings = add_random_line_nos(weekly_ratings)

    edge_case_keys = [
        "7.5",
        "007",
        "7.0",
        " 8 ",
        "+9",
        "1e1",
        "-0.5",
        "-7.9",
        "m12",
        "1e30",
        "1e999",
        "NaN",
        "1e-400",
        None,
    ]
    link_keys = [*map(str, movies[:45]), *edge_case_keys]
    external_ids = [f"{n:07d}" for n in range(400)]
    relevances = [round(rng.random(), 3) for _ in range(50)]
    scores = [
        (
            pick([movie], None, 999),
            pick([tag], None, 77),
            pick(relevances, *EDGE_CASE_RELEVANCES),
        )
        for movie in movies[:40]
        for tag in rng.choices(genome_tag_ids, k=14)
    ]

    fields = [
        "1",
        " 2 ",
        "+3",
        "-4",
        "4.5",
        ".5e1",
        '"6"',
        "",
        "NA",
        '"NA"',
        "x",
        '"a,b"',
        '"a""b"',
    ]
    fields += [
        'a"b',
        '"a"b',
        '"',
        str(INT64_MAX),
        str(INT64_MAX + 1),
        "1f",
        "inf",
        "\t1",
        '"two\nlines"',
        "١",
    ]
    files = [source.file_name for source in SOURCE_FILES.values()] + ["other.csv"]
    records = [
        (rng.choice(files), ",".join(pick(fields) for _ in range(rng.randint(2, 4))))
        for _ in range(2_500)
    ]

    return {
        "raw_movies": add_random_line_nos(
            add_duplicates(
                [make_movie_row(movie) for movie in [*movies, None, *movies[5:15]]]
            )
        ),
        "raw_ratings": add_random_line_nos(add_duplicates(ratings)),
        "raw_tags": add_random_line_nos(
            add_duplicates([make_tag_row(timestamps) for _ in range(1_200)])
        ),
        "raw_links": add_random_line_nos(
            [
                (
                    key,
                    *(
                        pick(external_ids, None, " ", "NA", " 42\t", "9" * 21)
                        for _ in range(2)
                    ),
                )
                for key in link_keys
            ]
        ),
        "raw_genome_tags": add_random_line_nos(
            [(tag, f" Trait {tag % 9}") for tag in genome_tag_ids[:-2]]
            + [(9, None), (10, " "), (1, "again"), (None, "x")]
        ),
        "raw_genome_scores": add_random_line_nos(add_duplicates(scores)),
        "weekly_ratings": weekly_ratings + rng.choices(weekly_ratings, k=60),
        "weekly_movies": add_random_line_nos(weekly_movies),
        "csv_records": add_random_line_nos(
            [*records, *((name, text) for name in files for text in (None, ""))]
        ),
    }
