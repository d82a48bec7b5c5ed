"""Test incremental token counts against a full re-encoding of the edited text."""

import random
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from footfall.llm import token_counts
from footfall.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted, make_df

EDITS_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    " the",
    "é",
    "😀",
    "\u00a0",
    "12",
    "!",
    " a b c d e f",
]


def test_counts_match_full_encoding_across_multiple_edit_rounds(
    spark, vocabulary, known_encoding
):
    rng = random.Random(7)
    texts = {
        doc_id: "".join(rng.choices(FRAGMENTS, k=doc_id % 150)) for doc_id in range(600)
    }
    trees_df = token_counts.build_trees(
        make_documents_df(spark, texts.items()), vocabulary
    )
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            max_end = len(text)
            for start in sorted(
                {rng.randint(0, len(text)) for _ in range(doc_id % 9)}, reverse=True
            ):
                end = min(start + rng.choice([0, 1, 2, 60]), max_end)
                replacement = "".join(
                    rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 3, 200]))
                )
                edits.append((doc_id, start, end, replacement))
                texts[doc_id], max_end = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:],
                    start,
                )
        trees_df = materialize(
            token_counts.apply_edit_table(
                trees_df, make_df(spark, EDITS_SCHEMA, edits), vocabulary
            ),
            "trees",
        )
        expected = [
            (doc_id, text, len(known_encoding.encode_ordinary(text)))
            for doc_id, text in texts.items()
        ]
        assert collect_sorted(trees_df.select("doc_id", "text", "n_tokens")) == expected


def test_small_edit_reencodes_only_small_span_of_long_text(spark, vocabulary):
    trees_df = token_counts.build_trees(
        make_documents_df(spark, [(1, random_text(1, 50_000))]), vocabulary
    )
    edited_df = token_counts.apply_edit_table(
        trees_df, make_df(spark, EDITS_SCHEMA, [(1, 99_000, 99_004, "new")]), vocabulary
    )
    assert 0 < edited_df.first().n_chars_encoded < 200


def test_invalid_edits_are_clamped_or_skipped(spark, vocabulary):
    edits = [
        (1, -5, 1, "A"),
        (1, 2, 5, None),
        (1, 4, 6, "-"),
        (1, 8, 7, "+"),
        (1, 99, 100, "!"),
        (1, None, 9, "?"),
    ]
    trees_df = token_counts.build_trees(
        make_documents_df(spark, [(1, "abcdefghi"), (2, None), (3, "kept")]), vocabulary
    )
    edited_df = token_counts.apply_edit_table(
        trees_df, make_df(spark, EDITS_SCHEMA, [*edits, (2, 0, 0, "new")]), vocabulary
    )
    assert collect_sorted(edited_df.select("doc_id", "text", "n_edits")) == [
        (1, "Ab-gh+i!", 5),
        (2, "new", 1),
        (3, "kept", 0),
    ]
    with pytest.raises(PythonException, match="changed after its tree was built"):
        collect_sorted(
            token_counts.apply_edits(
                trees_df.withColumn("text", lit("other")), lit(None), vocabulary
            )
        )


@pytest.mark.parametrize("has_rows", [True, False])
def test_whitespace_normalization_on_sample_corpus_and_edge_cases(
    spark, tmp_path, sample_texts, known_encoding, has_rows
):
    def compute_expected_counts(text):
        return (
            len(known_encoding.encode_ordinary(variant))
            for variant in (text, re.sub("[ \t-\r]+", " ", text))
        )

    rows = [*sample_texts.items(), *EDGE_CASE_DOCS] * has_rows
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = token_counts.tokens_after_tidying(spark, str(tmp_path)).select(
        "doc_id", "n_tokens", "n_tokens_tidied"
    )
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows
    )
