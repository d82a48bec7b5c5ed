"""Tests for byte-level BPE, using tiktoken as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.byte_pairs import decode_ids, encode_texts, token_round_trip
from footfall.llm.words import WordEncoder
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows
from tests.support import collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0'!.é商😀07²«€",
    "'s",
    "'ll",
    "the",
    "aaa",
    "Tion",
]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_edge_case_texts_match_tiktoken(vocabulary, known_encoding, texts):
    ids = WordEncoder(vocabulary.encode).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [known_encoding.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [2, 3, 17, 511, 512, 513, 20_000])
def test_ties_merge_leftmost_in_pre_tokens_of_any_length(
    vocabulary, known_encoding, length
):
    texts = [
        "a" * length,
        "=" * length,
        " " * length,
        "".join(random.Random(length).choices("aeinst", k=length)),
    ]
    assert vocabulary.encode(texts).to_pylist() == [
        known_encoding.encode_ordinary(text) for text in texts
    ]


def test_edge_case_docs_round_trip(spark, vocabulary, known_encoding):
    encoded = encode_texts(make_documents_df(spark, EDGE_CASE_DOCS), vocabulary)
    assert collect_sorted(encoded) == sort_rows(
        (doc_id, known_encoding.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert collect_sorted(decode_ids(encoded, vocabulary)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS
    )
    assert collect_sorted(encode_texts(make_documents_df(spark, []), vocabulary)) == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65])], "doc_id long, ids array<int>"
    )
    assert collect_sorted(decode_ids(df, vocabulary)) == [(1, b""), (2, b"ab")]


def test_sample_corpus_matches_tiktoken(
    spark, corpus_dir, sample_texts, known_encoding
):
    def build_expected_row(doc_id, text):
        ids = known_encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    assert collect_sorted(token_round_trip(spark, corpus_dir)) == sorted(
        build_expected_row(*row) for row in sample_texts.items()
    )
