"""Tests for repeated-passage removal against a brute-force window count, and for the underlying k-way merge."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import repeated_passages
from footfall.llm.repeated_passages import remove_repeated_passages
from footfall.llm.suffix_runs import LoserTree, RunCodec
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted


def reference_remove_passages(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        cleaned_text = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, cleaned_text, [span[0] for span in spans], [
            span[-1] + 1 for span in spans
        ]


def assert_matches_reference(spark, rows, window=200):
    result = remove_repeated_passages(
        make_documents_df(spark, rows).repartition(3), window
    )
    actual = collect_sorted(
        result.select("doc_id", "kept", "removed.start", "removed.end")
    )
    assert actual == sort_rows(reference_remove_passages(rows, window))


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_encoded_runs_merge_in_sorted_order_with_lcp_lengths(runs):
    codec = RunCodec()
    sorted_runs = [
        sorted((suffix, suffix[::-1], -run_index, 2**40, 7) for suffix in run)
        for run_index, run in enumerate(runs)
    ]
    lcp_lengths, merged = zip(
        *LoserTree([codec.decode(*codec.encode(run)) for run in sorted_runs]),
        strict=True,
    )
    suffixes = [entry[0] for entry in merged]
    assert sorted(merged) == sorted(entry for run in sorted_runs for entry in run)
    assert suffixes == sorted(suffixes)
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]


def test_merge_does_not_reread_known_common_prefix():
    read_counts = Counter()

    class ReadCountingBytes(bytes):
        def __getitem__(self, index):
            read_counts[index] += 1
            return super().__getitem__(index)

    def make_run(start):
        return (
            (
                100 if last_byte >= 4 else 0,
                (ReadCountingBytes(b"p" * 100 + bytes([last_byte])),),
            )
            for last_byte in range(start, 200, 4)
        )

    assert [
        entry[0][100] for _, entry in LoserTree([make_run(start) for start in range(4)])
    ] == list(range(200))
    assert {read_counts[index] for index in range(100)} == {2 * 3}


def test_passages_near_window_length_with_edge_case_docs(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "<" + "xyz" * 2_000 + ">"),
        (4, "c" * 120),
        (5, "c" * 120),
    ]
    for length in range(195, 215):
        passage = random_text(length, 80, "abcdefgh")[:length]
        rows += [
            (length, f"{random_text(-length, 30)}[{passage}]"),
            (-length, f"({passage}){random_text(length + 500, 30)}"),
        ]
    assert_matches_reference(spark, rows)


def test_high_frequency_passage_across_many_runs_and_two_levels(spark, monkeypatch):
    for name, value in {
        "_RUN_ENTRIES": 200,
        "_SLAB_BYTES": 1_000,
        "_RESOLVED_TOGETHER": 50,
        "_MOST_CUTS": 2,
    }.items():
        monkeypatch.setattr(repeated_passages, name, value)
    passage = random_text(0, 36)
    rows = [
        (
            doc_id,
            random_text(doc_id, doc_id % 9)
            + passage[doc_id % 30 :]
            + random_text(doc_id + 9_000, doc_id % 7),
        )
        for doc_id in range(1, 4_000)
    ]
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize("window", [1, 13])
def test_custom_window_sizes_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    assert_matches_reference(
        spark,
        [(doc_id, "".join(rng.choices("\0a", k=doc_id))) for doc_id in range(60)],
        window,
    )


def test_empty_input(spark):
    assert collect_sorted(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_reference(spark, samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet")
    rows = [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    expected = [
        (
            doc_id,
            len(cleaned_text) + sum(ends) - sum(starts),
            sum(ends) - sum(starts),
            len(ends),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, cleaned_text, starts, ends in reference_remove_passages(rows, 200)
    ]
    assert collect_sorted(
        repeated_passages.repeated_passages(spark, str(samples / "sf0.001"))
    ) == sorted(expected)
