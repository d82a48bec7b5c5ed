"""Tests for exact deduplication against the reference SQL, including forced fingerprint collisions."""

import duckdb
import pytest

from footfall.llm import exact_copies
from footfall.llm.corpus import drop_rows, read_table, row_key, doc_text
from footfall.llm.exact_copies import EXACT_COPIES_SQL, Fingerprinter
from footfall.session import changed_settings
from footfall.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_documents_df,
    random_text,
)
from tests.support import make_arrow_table, assert_matches_sql, collect_sorted

LONG_TEXT = random_text(1, 300)
ROWS = [
    *EDGE_CASE_DOCS,
    *enumerate(["a b", "a \t\x0b\r\n b", "a\nb", "a b ", " a b", "a\u00a0b", "A b"], 1),
    *enumerate(
        [
            LONG_TEXT + "x",
            LONG_TEXT.replace(" ", "\n ") + "x",
            LONG_TEXT + "y",
            LONG_TEXT + "z",
        ],
        10,
    ),
    *((doc_id, "a crowd of copies") for doc_id in range(400, 100, -1)),
]


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(primes=(2,), chunk_bytes=100)]
)
def test_edge_case_docs_match_sql(spark, fingerprinter):
    connection = duckdb.connect()
    connection.register(
        "documents", make_arrow_table("doc_id bigint, text string", ROWS)
    )
    assert_matches_sql(
        exact_copies.report_exact_duplicates(
            make_documents_df(spark, ROWS), fingerprinter
        ),
        connection,
        EXACT_COPIES_SQL,
    )


def test_fingerprint_is_independent_of_chunk_size(spark):
    texts = make_documents_df(
        spark, [(1, LONG_TEXT), (1, LONG_TEXT), (2, ""), (3, LONG_TEXT[::-1])]
    ).select(row_key(), doc_text())
    unchunked, chunked = (
        collect_sorted(
            exact_copies.compute_fingerprints(
                texts, Fingerprinter(chunk_bytes=size)
            ).drop("key")
        )
        for size in (1 << 16, 7)
    )
    assert unchunked == chunked
    assert len({tuple(fingerprint) for _, fingerprint in unchunked}) == 3


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (None, "a b"),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, "a b"),
        (None, "c"),
        (None, "c"),
        (6, ""),
        (5, None),
    ]
    deduplicated = exact_copies.drop_exact_duplicates(make_documents_df(spark, rows))
    passthrough_values = tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted(deduplicated) == [
        (None, "c", *passthrough_values),
        (3, "a\nb", *passthrough_values),
        (5, None, *passthrough_values),
    ]


def test_drop_rows_shuffles_texts_once(spark, corpus_dir, capsys):
    docs = read_table(spark, corpus_dir, "documents")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_rows(docs, materialize(docs.select(row_key()), "keys")).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(spark):
    assert (
        collect_sorted(
            exact_copies.report_exact_duplicates(make_documents_df(spark, []))
        )
        == []
    )


def test_sample_corpus_matches_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    assert_matches_sql(
        exact_copies.exact_copies(spark, corpus_dir), connection, EXACT_COPIES_SQL
    )
