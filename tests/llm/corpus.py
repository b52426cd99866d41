"""Small test corpora. All texts are synthetic, including the toxic and low-quality samples."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.operators.frames import create_small_df

INT64_MAX = 2**63 - 1
SYLLABLES = "ba de ki lo mu ra se ti vo wan ben cor dil fen gur".split()
INSULTS = ("nitwit", "blockhead", "numbskull")
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score kept size key record document fingerprint ids copies part index before rank shard words count".split()

_rng = random.Random(0)
VOCABULARY = [
    "the",
    "of",
    "a",
    "in",
    *("".join(_rng.choices(SYLLABLES, k=_rng.randint(1, 4))) for _ in range(3_000)),
]
FREQUENCIES = [1 / (rank + 2) for rank in range(len(VOCABULARY))]


def sentence(rng: random.Random) -> str:
    return (
        " ".join(
            rng.choices(VOCABULARY, FREQUENCIES, k=rng.randint(4, 14))
        ).capitalize()
        + "."
    )


def make_prose(rng: random.Random, num_sentences: int = 10) -> str:
    return "".join(
        sentence(rng) + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


def make_toxic_text(rng: random.Random) -> tuple[str, str]:
    """Return a text and the single toxic sentence it contains."""
    toxic_sentence = f"{sentence(rng)[:-1]} {rng.choice(INSULTS)}!"
    return f"{make_prose(rng, 4)} {toxic_sentence} {make_prose(rng, 4)}", toxic_sentence


def make_junk_text(rng: random.Random) -> str:
    words = make_prose(rng).split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#$%&") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words[:5] for _ in range(20)),
        ]
    )


LONG_TEXT = make_prose(random.Random(1), 3_000)
# doc_id, text, source
EDGE_CASE_ROWS = [
    (-INT64_MAX - 1, None, "a"),
    (-7, "", None),
    (-6, " \t\r\n\x0b\x0c", "a"),
    (-5, "One", "é"),
    (-4, "Two WORDS", "B"),
    (-3, "İstanbul ÉCOLE Kelvin 東京は晴れ 🙂🙂 no break\x1cfield\x00nul", "a"),
    (-2, "x" * 20_000, "a"),
    (-1, "A row that comes three times.", "a"),
    (-1, "A row that comes three times.", "a"),
    (-1, "A row that comes three times.", "a"),
    (-1, "Another text under the same id.", "B"),
    (None, "A text without an id.", "B"),
    (None, "Another text, also without one.", None),
    (None, None, None),
    (INT64_MAX, LONG_TEXT, "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``doc_id, text[, source]`` rows, adding columns with conflicting names."""
    df = create_small_df(
        spark,
        [(*row, "a")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    extra_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return df.repartition(3).withColumns(extra_columns)


def reference_components(num_nodes: int, edges: list) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
