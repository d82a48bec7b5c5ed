"""Tests for sequence packing: chunks are checked against the tokenizer, bounds against exhaustive search."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import packing
from footfall.llm.words import get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows
from tests.support import collect_sorted, make_df


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    placements = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate([*bin_loads, 0])
    }
    return min(
        optimal_bin_count(rest, capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


def count_valid_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    partition_stats = collect_sorted(
        packed.select("partition", "partition_sequences", "partition_bound").distinct()
    )
    assert sum(num_sequences for _, num_sequences, _ in partition_stats) == len(
        sequence_lengths
    )
    assert all(
        lower_bound <= num_sequences
        for _, num_sequences, lower_bound in partition_stats
    )
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 12), max_size=7), st.integers(12, 15))
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    items = np.array(lengths, np.int64)
    bins, _ = packing.best_fit_decreasing(items, capacity)
    lower_bound = packing.bin_count_lower_bound(items, capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert packing.bin_count_lower_bound(np.array([80] * 4 + [25] * 5), 100) == 6


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(4)
    rows = [(serial, rng.randint(26, 74), -1) for serial in range(600)]
    chunks = make_df(spark, "serial bigint, length bigint, offset bigint", rows)
    without_exchanges, with_exchanges = (
        packing.pack_chunks(chunks, 100, partition_size=75, exchanges=num_exchanges)
        for num_exchanges in (0, 3)
    )
    assert count_valid_sequences(with_exchanges, 100) < count_valid_sequences(
        without_exchanges, 100
    )
    assert collect_sorted(with_exchanges.select("serial", "length")) == [
        row[:2] for row in rows
    ]


def test_edge_case_docs_are_chunked_packed_and_assembled(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "<|endoftext|>é" * 200),
        *((num_tokens, " a" * num_tokens) for num_tokens in (62, 63, 64, 127, 128)),
    ]
    packed = packing.pack_chunks(
        packing.tokenize_and_chunk(make_documents_df(spark, rows), capacity=64), 64
    )
    assert collect_sorted(
        packed.select("doc_id", "piece", "start", "length", "ids")
    ) == sort_rows(reference_pieces(rows, 64))
    sequences = dict(collect_sorted(packing.assemble_sequences(packed)))
    assert len(sequences) == count_valid_sequences(packed, 64)
    for sequence_id, offset, ids in collect_sorted(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_and_invalid_input(spark):
    assert collect_sorted(packing.plan_sequences(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack_chunks(make_df(spark, "length bigint", [(9,)]), 8)
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_chunk(
            make_documents_df(spark, []),
            tokenizer_path=get_tokenizer_path("word_bpe_49k.json"),
        )


def test_sample_corpus_matches_reference_and_packs_efficiently(
    spark, corpus_dir, sample_texts
):
    packed = packing.packed_sequences(spark, corpus_dir)
    expected = sorted(
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_pieces(sample_texts.items(), 2048)
    )
    assert (
        collect_sorted(packed.select("doc_id", "piece", "start", "length", "ids_crc32"))
        == expected
    )
    assert (
        count_valid_sequences(packed, 2048)
        <= 1.005 * sum(chunk[3] for chunk in expected) / 2048 + 1
    )
