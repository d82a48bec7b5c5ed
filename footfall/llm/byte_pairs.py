"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

Pre-tokens of similar length are bucketed into the rows of one matrix. In each step, every row merges its leftmost
lowest-rank pair, the two affected pairs are looked up in a hash table, and the matrix is compacted by dropping one
column and all finished rows. No shuffle is needed; only the vocabulary is serialized to the tasks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2

from footfall.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    split_batches_by_size,
)
from footfall.llm.corpus import doc_id, read_table, doc_text
from footfall.llm.words import WordEncoder, get_tokenizer_path

# The pre-tokenization pattern that the byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_MAX_ROW_WIDTH = 512
_MATRIX_CELLS = 1 << 19
_SLICE_BYTES = 2 << 20


class PairTable:
    """An open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[tuple[int, int], int]) -> None:
        self._bits = (2 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys = np.array([left << 32 | right for left, right in ranks], np.int64)
        for key, slot, rank in zip(
            keys.tolist(), self._home(keys).tolist(), ranks.values(), strict=True
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - self._bits)).view(
            np.int64
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Pairs not in the vocabulary get ``_NO_RANK``, which exceeds all ranks."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. It must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(
            {
                (ranks[token[:split]], ranks[token[split:]]): rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Defaults to the byte-level 50k vocabulary."""
        lines = (
            Path(path or get_tokenizer_path("byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Pre-tokenize each text with ``SPLIT_PATTERN`` and encode it as token ids."""
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        pre_tokens = pa.array(
            [match for text_matches in matches for match in text_matches], pa.binary()
        ).dictionary_encode()
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        return concat_lists(
            ids, lengths_to_offsets([len(text_matches) for text_matches in matches])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        empty_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        data, offsets = flatten_to_bytes(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        vocab_ids = np.array(
            [
                self._ranks.get(pre_token, _NO_RANK)
                for pre_token in pre_tokens.to_pylist()
            ],
            np.int32,
        )
        lengths = pc.binary_length(pre_tokens).to_numpy()
        widths = np.where(
            vocab_ids == _NO_RANK, 1 << np.ceil(np.log2(lengths)).astype(np.int64), 0
        )
        bucket_indices = [np.flatnonzero(widths == 0)]
        encoded = [
            to_list_array(
                vocab_ids[bucket_indices[0]], np.arange(len(bucket_indices[0]) + 1)
            )
        ]
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _MATRIX_CELLS // width)
            bucket_indices.append(bucket)
            for start in range(0, len(bucket), batch_size):
                batch = pre_tokens.take(bucket[start : start + batch_size])
                if width <= _MAX_ROW_WIDTH:
                    encoded.append(self._merge_matrix(batch, width))
                else:
                    encoded.append(
                        pa.array(
                            map(self._merge_long, batch.to_pylist()),
                            pa.list_(pa.int32()),
                        )
                    )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(bucket_indices))
        )

    def _merge_matrix(self, pre_tokens: pa.Array, width: int) -> pa.ListArray:
        data, offsets = flatten_to_bytes(pre_tokens)
        # The extra padding column is a sentinel: the right neighbour of a full row and, at index -1, the left
        # neighbour of every row.
        ids = np.full((len(pre_tokens), width + 1), _NO_RANK, np.int32)
        ids[np.arange(width + 1) < np.diff(offsets)[:, None]] = self._byte_ids[data]
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        output_ids = np.full_like(ids, _NO_RANK)
        output_rows = np.arange(len(ids))
        while len(output_rows):
            num_cols = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged_ids != _NO_RANK
            output_ids[output_rows[~active], :num_cols] = ids[~active]
            keep_mask = active[:, None] & (
                np.arange(num_cols) != merge_pos[:, None] + 1
            )
            ids = ids[keep_mask].reshape(-1, num_cols - 1)
            ranks = ranks[keep_mask].reshape(-1, num_cols - 1)
            output_rows = output_rows[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged_ids, ids[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
        token_mask = output_ids != _NO_RANK
        return to_list_array(
            output_ids[token_mask], lengths_to_offsets(token_mask.sum(axis=1))
        )

    def _merge_long(self, pre_token: bytes) -> list[int]:
        """Apply the same merges in the same order using a heap, since ``_merge_matrix`` is quadratic in row length."""
        size = len(pre_token)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = []

        def push_pair(start: int, middle: int, end: int) -> None:
            if (rank := self._ranks.get(pre_token[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_pair(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                if start:
                    push_pair(prev_start[start], start, end)
                if end < size:
                    push_pair(start, end, next_start[end])
        return [
            self._ranks[pre_token[start:end]]
            for start, end in enumerate(next_start)
            if end
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, without special tokens. ``decode_again`` adds the ``decoded`` bytes.

    Null or empty texts produce no ids, and long texts are not truncated. Among pairs of equal rank, the leftmost
    merges first. Null document ids and duplicate rows pass through, other columns are ignored, and empty input
    produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.encode)
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": vocabulary.decode(ids)} if decode_again else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return docs.select(doc_id(), doc_text()).mapInArrow(encode_batches, schema)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, decoded``. Null and unknown token ids decode to empty bytes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": vocabulary.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(doc_id(), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), decode_again=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
