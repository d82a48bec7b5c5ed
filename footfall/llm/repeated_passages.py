"""Remove every byte covered by a repeated window, using a distributed merge sort of a sparse suffix array.

1. The *anchor* of a window is its minimizer (the n-gram with the lowest hash), so equal windows have their anchors
   at the same offset. Only suffixes starting at anchors are sorted, each with the context its windows cover.
2. Tasks sort those suffixes into runs, range-partition the runs on shared splitters, and shuffle them front-coded.
3. Each range's task merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent
   suffixes. The fan-out per run is bounded, so very large range counts need an intermediate level of wider ranges.
4. Suffixes that share an n-gram are now adjacent. A window is repeated if and only if another of them matches it
   far enough to the right and to the left. Hashes only select anchors; all matches compare the actual bytes.

A passage shared by many documents does not cause skew. Its copies within a run are deduplicated before the shuffle,
and frequent n-grams have the lowest priority as anchors, so windows that overlap its ends spread over all ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    flatten_to_bytes,
    iter_sorted_groups,
    split_batches_by_size,
)
from footfall.llm.corpus import doc_id, read_table
from footfall.llm.suffix_runs import (
    SuffixEntry,
    LoserTree,
    LcpEntry,
    RunCodec,
    common_prefix_lengths,
)
from footfall.operators.partitioning import get_shuffle_partitions
from footfall.sources.scratch import materialize_measured

_MAX_GRAM_BYTES = 32
_SAMPLE_STRIDE = 1_024
_MIN_FREQUENT_SAMPLES = 3
_MAX_FREQUENT_GRAMS = 1 << 18
_FREQUENT_BITS = 22
_RANGE_BYTES = 16 << 20
_MAX_RANGES = 1 << 20
_MOST_CUTS = 4_096
_SLICE_BYTES = 1 << 20
_SLAB_BYTES = 1 << 16
_RUN_ENTRIES = 1 << 16
_RESOLVED_TOGETHER = 1 << 14

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_COVERAGE_SCHEMA = pa.schema([("owner", pa.int64()), ("tag", pa.int64()), *_SPAN_TYPE])
_RUNS_SCHEMA = pa.schema(
    [
        ("task", pa.int32()),
        ("numbers", pa.binary()),
        ("letters", pa.binary()),
        ("settled", pa.binary()),
    ]
)


@dataclass(frozen=True)
class _PartitionPlan:
    """Settings shared by all tasks. ``frequent`` and ``splitters`` are sampled and affect only load balancing."""

    window: int
    gram: int
    frequent: np.ndarray
    splitters: Sequence[bytes]

    @property
    def ranges(self) -> int:
        """The number of range partitions, which is also the number of tasks at each merge level."""
        return len(self.splitters) + 1

    def widths(self) -> list[int]:
        """Return the number of adjacent ranges per partition at each merge level, ending with one."""
        num_levels = max(1, math.ceil(math.log(self.ranges, _MOST_CUTS)))
        return [
            math.ceil(self.ranges ** (1 / num_levels)) ** level
            for level in reversed(range(num_levels))
        ]


def _hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position. ``gram`` must be a power of two."""
    hashes, width = data.astype(np.uint32), 1
    while width < gram:
        hashes = (hashes[:-width] * 0x9E3779B1 + hashes[width:]) * 0x85EBCA6B
        hashes ^= hashes >> 15
        width *= 2
    return hashes


def _iter_anchored_suffixes(
    batch: pa.RecordBatch, layout: _PartitionPlan
) -> Iterator[list[SuffixEntry]]:
    """Yield the suffix entries of all anchors, one chunk of windows at a time."""
    data, offsets = flatten_to_bytes(batch["text"])
    text = data.tobytes()
    owners = batch["owner"].to_numpy()
    tags = batch["tag"].to_numpy()
    grams_per_window = layout.window - layout.gram + 1
    for chunk_start in range(0, len(data) - layout.window + 1, _SLAB_BYTES):
        hashes = _hash_grams(
            data[chunk_start : chunk_start + _SLAB_BYTES + layout.window - 1],
            layout.gram,
        )
        ranks = (
            layout.frequent.take(hashes >> (32 - _FREQUENT_BITS)).astype(np.uint32)
            << 31
            | hashes >> 1
        )
        minimizers = ranks.astype(np.int64) << 31 | np.arange(len(ranks))
        covered = 1
        while step := min(covered, grams_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        first_windows = np.flatnonzero(np.diff(minimizers, prepend=-1))
        anchors = chunk_start + minimizers[first_windows] % (1 << 31)
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        starts = np.maximum(chunk_start + first_windows, offsets[rows])
        ends = np.minimum(
            chunk_start
            + np.append(first_windows[1:], len(minimizers))
            - 1
            + layout.window,
            offsets[rows + 1],
        )
        columns = np.array(
            [starts, anchors, ends, owners[rows], tags[rows], anchors - offsets[rows]]
        )
        yield [
            (text[anchor:end], text[start:anchor], owner, tag, position)
            for start, anchor, end, owner, tag, position in columns.T[
                ends - starts >= layout.window
            ].tolist()
        ]


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans that have equal keys. Each row is ``*keys, start, end``."""
    merged: list[list[int]] = []
    for *keys, start, end in sorted(spans):
        if merged and start <= merged[-1][-1] and keys == merged[-1][:-2]:
            merged[-1][-1] = max(merged[-1][-1], end)
        else:
            merged.append([*keys, start, end])
    return merged


def _sort_and_partition_run(
    entries: Iterable[SuffixEntry], layout: _PartitionPlan, width: int
) -> pa.RecordBatch:
    """Sort ``entries`` into partitions of ``width`` ranges, assigning each to the task of one of its ranges.

    Duplicate entries are resolved locally: their spans are emitted as ``settled``, and only one copy is shuffled.
    """
    distinct, duplicate_spans = [], []
    for (suffix, context), copies in groupby(sorted(entries), itemgetter(0, 1)):
        first, *rest = copies
        distinct.append(first)
        if rest:
            duplicate_spans += [
                (owner, tag, pos - len(context), pos + len(suffix))
                for _, _, owner, tag, pos in (first, *rest)
            ]

    codec, rows = RunCodec(), []
    for partition, group in groupby(
        distinct,
        lambda entry: bisect_left(layout.splitters, entry[0][: layout.gram]) // width,
    ):
        run = list(group)
        tasks = range(layout.ranges)[partition * width : (partition + 1) * width]
        metadata, payload = codec.encode(run)
        rows.append(
            {
                "task": tasks[hash(run[0][2:]) % len(tasks)],
                "numbers": metadata,
                "letters": payload,
            }
        )
    if duplicate_spans:
        rows.append(
            {
                "task": hash(duplicate_spans[0]) % layout.ranges,
                "settled": np.array(_merge_spans(duplicate_spans), "<i8").tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _RUNS_SCHEMA)


def _sort_runs(
    layout: _PartitionPlan, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in split_batches_by_size(batches, _SLICE_BYTES)
        for chunk in _iter_anchored_suffixes(batch, layout)
    )
    for entries in batched(chain.from_iterable(chunks), _RUN_ENTRIES):
        yield _sort_and_partition_run(entries, layout, width)


def _merge_runs(task_batch: pa.RecordBatch) -> Iterable[LcpEntry]:
    metadata, payloads = (
        task_batch[name].drop_null().to_pylist() for name in ("numbers", "letters")
    )
    runs = list(
        starmap(RunCodec().decode, sorted(zip(metadata, payloads, strict=True)))
    )
    return LoserTree(runs) if runs else ()


def _merge_and_repartition(
    layout: _PartitionPlan, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task_batch in iter_sorted_groups(batches, "task"):
        yield task_batch.filter(task_batch["settled"].is_valid())
        for entries in batched(
            map(itemgetter(1), _merge_runs(task_batch)), _RUN_ENTRIES
        ):
            yield _sort_and_partition_run(entries, layout, width)


def _iter_shared_gram_batches(
    merged: Iterable[LcpEntry], gram: int
) -> Iterator[list[LcpEntry]]:
    """Yield batches of the entries that share their n-gram with a neighbour, never splitting an n-gram's group."""
    batch, pending = [], None
    for lcp_entry in merged:
        if lcp_entry[0] < gram:
            pending = lcp_entry
            continue
        if pending:
            if len(batch) >= _RESOLVED_TOGETHER:
                yield batch
                batch = []
            batch.append(pending)
            pending = None
        batch.append(lcp_entry)
    if batch:
        yield batch


def _find_repeated_spans(
    lcp_entries: list[LcpEntry], window: int, gram: int
) -> np.ndarray:
    """Return ``owner, tag, start, end`` for each entry's repeated windows. They overlap, so they form one span."""
    right_lcp, entries = zip(*lcp_entries, strict=True)
    suffixes, contexts, *locations = zip(*entries, strict=True)
    owners, tags, positions = np.array(locations)
    right_lcp, context_lengths, suffix_lengths = np.array(
        [right_lcp, [*map(len, contexts)], [*map(len, suffixes)]]
    )
    reversed_contexts = [context[::-1] for context in contexts]
    order = sorted(range(len(lcp_entries)), key=reversed_contexts.__getitem__)
    left_lcp = common_prefix_lengths([reversed_contexts[index] for index in order])
    rank = np.argsort(order)

    min_offset = np.full(len(lcp_entries), window)
    max_offset = np.full(len(lcp_entries), -1)
    for offset in range(window - gram + 1):
        candidates = np.flatnonzero(
            (context_lengths >= offset) & (suffix_lengths >= window - offset)
        )
        # Windows are equal if they fall into the same LCP interval in both sort orders.
        class_ids = (
            np.cumsum(right_lcp < window - offset)[candidates] << 32
            | np.cumsum(left_lcp < offset)[rank[candidates]]
        )
        _, inverse, counts = np.unique(
            class_ids, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[inverse] > 1]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
    return np.column_stack(
        [owners, tags, positions - max_offset, positions - min_offset + window]
    )[max_offset >= 0]


def _merge_and_match(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task_batch in iter_sorted_groups(batches, "task"):
        for packed_spans in task_batch["settled"].drop_null().to_pylist():
            yield pa.record_batch(
                list(
                    np.frombuffer(packed_spans, "<i8")
                    .reshape(-1, len(_COVERAGE_SCHEMA))
                    .T
                ),
                _COVERAGE_SCHEMA,
            )
        for lcp_entries in _iter_shared_gram_batches(_merge_runs(task_batch), gram):
            yield pa.record_batch(
                list(_find_repeated_spans(lcp_entries, window, gram).T),
                _COVERAGE_SCHEMA,
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _SLICE_BYTES):
        removed_spans = [
            _merge_spans(coverage or []) for coverage in batch["cover"].to_pylist()
        ]
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), removed_spans, strict=True):
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        spans = pa.array(
            [list(map(tuple, doc_spans)) for doc_spans in removed_spans],
            pa.list_(_SPAN_TYPE),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "kept": cleaned_texts, "removed": spans}
        )


def _plan_partitions(texts_df: DataFrame, window: int) -> _PartitionPlan:
    """Sample one n-gram per KiB, then collect a bounded number of frequent n-grams and range splitters."""
    gram = min(_MAX_GRAM_BYTES, 1 << max(window.bit_length() - 2, 0))
    first = pmod(xxhash64("owner", "tag"), lit(_SAMPLE_STRIDE)) + 1
    last = length("text") - gram + 1
    starts = when(first <= last, sequence(first.cast("int"), last, lit(_SAMPLE_STRIDE)))
    grams_df = texts_df.select(
        explode(transform(starts, lambda pos: substring("text", pos, lit(gram)))).alias(
            "gram"
        )
    )
    sample_df, metrics = materialize_measured(
        grams_df.groupBy("gram").count(), "gram-sample", grams=F.sum("count")
    )

    frequent_df = (
        sample_df.where(col("count") >= _MIN_FREQUENT_SAMPLES)
        .orderBy(desc("count"))
        .limit(_MAX_FREQUENT_GRAMS)
    )
    is_frequent = np.zeros(1 << _FREQUENT_BITS, bool)
    data, _ = flatten_to_bytes(frequent_df.toArrow()["gram"].combine_chunks())
    is_frequent[_hash_grams(data, gram)[::gram] >> (32 - _FREQUENT_BITS)] = True

    corpus_bytes = (metrics["grams"] or 0) * _SAMPLE_STRIDE
    num_ranges = min(
        max(get_shuffle_partitions(texts_df), corpus_bytes // _RANGE_BYTES), _MAX_RANGES
    )
    partitioned_df = sample_df.repartitionByRange(num_ranges, "gram").withColumn(
        "range", spark_partition_id()
    )
    splitters = (
        partitioned_df.groupBy("range")
        .agg(F.max("gram").alias("last"))
        .toArrow()["last"]
        .to_pylist()
    )
    return _PartitionPlan(window, gram, is_frequent, sorted(splitters)[:-1])


def remove_repeated_passages(docs_df: DataFrame, window: int = 200) -> DataFrame:
    """Return ``doc_id, kept, removed`` per row: the remaining bytes and the ``start, end`` of each removed span.

    A byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere in the input, including
    overlapping occurrences and those in the same document. All copies are removed, so no tie-breaking is needed and
    duplicate rows remove each other's text. ``kept`` is binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are not truncated.
    Null ids pass through, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    text = coalesce(col("text").cast("binary"), lit(b""))
    # Identical texts lose the same bytes, so the join key only has to distinguish different texts that share an id.
    owner = coalesce(doc_id(), xxhash64(text))
    tag = F.hash(text).cast("long")
    texts_df = docs_df.select(
        doc_id(), owner.alias("owner"), tag.alias("tag"), text.alias("text")
    )
    layout = _plan_partitions(texts_df, window)
    # Sort for determinism, so that a retried task produces the same runs and resolves the same duplicates.
    runs_df = texts_df.drop("doc_id").sortWithinPartitions("owner", "tag")
    stage_fn = _sort_runs
    for width in layout.widths():
        runs_df = runs_df.mapInArrow(
            partial(stage_fn, layout, width), from_arrow_schema(_RUNS_SCHEMA)
        )
        runs_df = runs_df.repartitionById(layout.ranges, "task")
        stage_fn = _merge_and_repartition
    coverage_df = (
        runs_df.mapInArrow(
            partial(_merge_and_match, window, layout.gram),
            from_arrow_schema(_COVERAGE_SCHEMA),
        )
        .groupBy("owner", "tag")
        .agg(collect_set(array("start", "end")).alias("cover"))
    )
    joined_df = texts_df.join(coverage_df, ["owner", "tag"], "left").select(
        "doc_id", "text", "cover"
    )
    return joined_df.mapInArrow(
        _remove_spans,
        "doc_id long, kept binary, removed array<struct<start: long, end: long>>",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeated 200-byte substrings, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
