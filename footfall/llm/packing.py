"""Best-fit decreasing packing of tokenized documents into training sequences, with per-partition lower bounds.

Chunks are randomly assigned to partitions of bounded size. Dual-feasible functions (Fekete and Schepers, "New
classes of fast lower bounds for bin packing problems", 2001) give a lower bound on each partition's sequence count.
A partition that reaches its bound is optimal and is left unchanged. The others are paired, and the chunks in each
pair's underfilled sequences are pooled and repacked.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm.batches import (
    to_binary_array,
    enumerate_parts,
    lengths_to_offsets,
    split_batches_by_size,
)
from footfall.llm.byte_pairs import SPLIT_PATTERN
from footfall.llm.corpus import doc_id, read_table, doc_text
from footfall.llm.words import WordEncoder, get_tokenizer_path
from footfall.operators.partitioning import force_repartition
from footfall.sources.scratch import materialize_measured

SEQUENCE_LENGTH = 2048

_SLICE_BYTES = 2 << 20
_MAX_RANKED_WORD_LENGTH = 1_024
_NUM_STAIRCASE_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "length long, partition long, bin long, offset long, partition_sequences long, partition_bound long"


def _read_tokenizer(path: str | None) -> str:
    tokenizer_json = Path(path or get_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    normalizer, pre_tokenizer = itemgetter("normalizer", "pre_tokenizer")(
        json.loads(tokenizer_json)
    )
    is_byte_level = (
        pre_tokenizer
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or normalizer:
        raise ValueError(
            "packing needs a byte-level tokenizer that leaves the text unchanged"
        )
    return tokenizer_json


def _build_word_encode_fn(tokenizer_json: str) -> Callable[[list[str]], pa.ListArray]:
    """Build a function that encodes words to token ids with the tokenizer defined by ``tokenizer_json``.

    If ids follow merge order and every token encodes to itself, merging by the rank of the concatenated bytes gives
    the same ids. The tiktoken library does this three times as fast, except on very long words.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    merged = [
        "".join(pair).replace(" ", "")
        for pair in json.loads(tokenizer_json)["model"]["merges"]
    ]
    if merged != sorted(merged, key=vocab.get) or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged
    ):
        raise ValueError(
            "packing needs a tokenizer whose ids are the ranks of its merges"
        )

    # The tokenizer file maps printable bytes to themselves and all other bytes to code points starting at 256.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    char_to_byte = dict(
        zip(
            alphabet,
            sorted(range(256), key=lambda byte: chr(byte) not in alphabet),
            strict=True,
        )
    )
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*alphabet, *merged)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: str) -> list[int]:
        if len(word) <= _MAX_RANKED_WORD_LENGTH:
            return encoding.encode_ordinary(word)
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda words: pa.array(map(encode, words), pa.list_(pa.int32()))


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into chunks only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``piece`` is the chunk index and ``ids`` holds little-endian
    32-bit integers. Every chunk of a document except the first is full. Special token strings are encoded as ordinary
    text. A null or empty text gives one chunk containing only ``eos_id``. Rows with null or duplicate ids are
    processed normally, other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = _read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(_build_word_encode_fn(tokenizer_json))
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
            ).astype("<u4")
            rows, chunk_idx = enumerate_parts(token_counts // capacity + 1)
            lengths = np.where(
                chunk_idx == 0, token_counts[rows] % capacity + 1, capacity
            )
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_idx.astype(np.int32),
                    "start": offsets[:-1] - lengths_to_offsets(token_counts + 1)[rows],
                    "length": lengths,
                    "ids": to_binary_array(ids.view(np.uint8), offsets * ids.itemsize),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), doc_text()).mapInArrow(tokenize_batches, schema)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest bin they fit in, and return each item's bin and offset."""
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    # Bit r of ``space_mask`` is set if some bin has exactly r units of free space.
    space_mask = 0
    bins_by_space = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fitted in a bin still fits. Those used here map sizes
    below a cutoff to zero and their complements to a full bin, then round the rest down with a staircase function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    staircases = (
        np.where(
            sizes * (steps + 1) % capacity == 0,
            sizes * steps,
            sizes * (steps + 1) // capacity * capacity,
        )
        for steps in range(1, _NUM_STAIRCASE_FUNCTIONS + 1)
    )
    lower_bound = 0
    for scaled_sizes in (sizes, *staircases):
        prefix_sums = lengths_to_offsets(scaled_sizes * counts)
        midrange_totals = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        lower_bound = max(
            lower_bound,
            int((full_bins - (-midrange_totals // scaled_sizes[capacity])).max()),
        )
    return lower_bound


def _build_placement_table(
    chunks: pa.Table,
    partition_ids: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Return the placement of ``chunks``, with each partition's renumbered bins, bin count and lower bound."""
    lengths = chunks["length"].to_numpy()
    local_bins, bin_counts, lower_bounds = np.empty((3, len(chunks)), np.int64)
    for partition_id in np.unique(partition_ids):
        mask = partition_ids == partition_id
        distinct_bins, local_bins[mask] = np.unique(bins[mask], return_inverse=True)
        bin_counts[mask], lower_bounds[mask] = len(
            distinct_bins
        ), bin_count_lower_bound(lengths[mask], capacity)
    placement = {"partition": partition_ids, "bin": local_bins, "offset": offsets}
    certificate = {"partition_sequences": bin_counts, "partition_bound": lower_bounds}
    return pa.table(
        {name: chunks[name] for name in ("row", "serial", "length")}
        | placement
        | certificate
    )


def _pack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    chunks = chunks.sort_by("serial")
    bins, offsets = best_fit_decreasing(chunks["length"].to_numpy(), capacity)
    return _build_placement_table(
        chunks, chunks["partition"].to_numpy(), bins, offsets, capacity
    )


def _repack_partition_pair(chunks: pa.Table, capacity: int) -> pa.Table:
    """Repack the underfilled bins of two partitions together. If that saves a bin, assign the new bins round-robin."""
    chunks = chunks.sort_by("serial")
    lengths, partition_ids, offsets = (
        chunks[name].to_numpy().copy() for name in ("length", "partition", "offset")
    )
    partitions, partition_idx = np.unique(partition_ids, return_inverse=True)
    bins = chunks["bin"].to_numpy() * len(partitions) + partition_idx
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    new_bins, offsets[underfilled] = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(new_bins)) >= len(np.unique(bins[underfilled])):
        return chunks
    partition_ids[underfilled], bins[underfilled] = (
        partitions[new_bins % len(partitions)],
        bins.max() + 1 + new_bins,
    )
    return _build_placement_table(chunks, partition_ids, bins, offsets, capacity)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_size: int = 8_192,
    exchanges: int = 3,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks``, each of which must have a ``length`` from 1 to ``capacity``.

    ``partition, partition_sequences, partition_bound`` form the optimality certificate: a partition's chunks cannot
    be packed into fewer sequences than its bound. For up to ``exchanges`` rounds, partitions above their bound are
    repacked in new pairs. Chunks of equal length are placed in input order. Input columns with the same name as one
    of the five added columns are replaced.
    """
    length = col("length").cast("long")
    partition = col("partition")
    rows = chunks.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial"), length
    )
    rows, metrics = materialize_measured(
        rows, "pieces", all=count("*"), fit=count_if(length.between(1, capacity))
    )
    if metrics["fit"] < metrics["all"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    num_partitions = max(1, -(-metrics["all"] // partition_size))
    schema = StructType(
        [*rows.drop("length").schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    partitioned = force_repartition(
        rows.withColumn("partition", pmod(xxhash64("serial"), lit(num_partitions))),
        "partition",
    )
    packed = partitioned.groupBy("partition").applyInArrow(
        lambda group: _pack_partition(group, capacity), schema
    )

    has_gap = col("partition_sequences") > col("partition_bound")
    for bit in range(min(exchanges, (num_partitions - 1).bit_length())):
        packed, metrics = materialize_measured(
            packed, "packing", gaps=count_if(has_gap)
        )
        if not metrics["gaps"]:
            break
        paired = force_repartition(
            packed.filter(has_gap).withColumn("pair", partition.bitwiseOR(1 << bit)),
            "pair",
        )
        repacked = paired.groupBy("pair").applyInArrow(
            lambda group: _repack_partition_pair(group.drop("pair"), capacity), schema
        )
        packed = packed.filter(~has_gap).unionByName(repacked)

    added_cols = [
        "sequence_id",
        "offset",
        "partition",
        "partition_sequences",
        "partition_bound",
    ]
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in added_cols
    )
    return packed.withColumn(
        "sequence_id", shiftleft(partition, 32) + col("bin")
    ).select(*passthrough_cols, *added_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, ids`` training sequences. The input must still include ``ids``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(concatenated_ids.alias("ids"))


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Return the placement of each chunk of ``docs``, replacing token ids with a checksum to avoid shuffling them."""
    return pack_chunks(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk in sequences of at most 2,048 tokens."""
    return plan_sequences(read_table(spark, data_dir, "documents"))
