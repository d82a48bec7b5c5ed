"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "ids",
    "spans",
    "score",
    "kept",
    "leader",
    "host",
    "rank",
    "bucket",
    "tree",
    "length",
    "a.b",
)


def random_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tur", "é", "sen", "vo", "ß"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (None, None),
    (None, random_text(901, 80)),
    (None, random_text(902, 80)),
    (904, random_text(902, 80)),
    (905, random_text(903, 80)),
    (905, random_text(903, 80)),
    (905, random_text(904, 80)),
    (-(2**63), "\0 nul, 😀 and 商品\u00a0\u2003 <|endoftext|> it's  \n"),
    (2**63 - 1, random_text(905, 40_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns that conflict with internal column names."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
