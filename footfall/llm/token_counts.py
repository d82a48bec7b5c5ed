"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node stores the character
and token counts of its subtree. An edit locates its leaves by character offset. Only those leaves are re-encoded,
and their ancestors' sums are updated. Trees are serialized to a regular column, so they can be saved and edited later.

Null or empty text has zero tokens, and long text is not truncated. Rows with null or duplicate ids each get their
own tree, extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, struct, transform

from footfall.llm.batches import lengths_to_offsets, split_batches_by_size
from footfall.llm.byte_pairs import Vocabulary
from footfall.llm.corpus import (
    COLLAPSIBLE_WHITESPACE_PATTERN,
    doc_id,
    read_table,
    doc_text,
)
from footfall.llm.spans import find_spans
from footfall.llm.words import WordEncoder, split_words

_WORDS_PER_LEAF = 8
_MAX_WORDS_PER_LEAF = 32
# Number of lookahead characters that determine whether a position is a valid leaf boundary.
_CONTEXT_SIZE = 2
_SLICE_BYTES = 1 << 20
_TREES_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"

Edit = tuple[int, int, str]


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, serialized: bytes) -> None:
        self.chars, self.tokens = (
            np.frombuffer(serialized, "<u4").reshape(2, -1).tolist()
        )
        self.slots = len(self.chars) // 2

    @staticmethod
    def store(leaves: np.ndarray) -> bytes:
        """Build and serialize a tree from ``leaves``: one row of character counts and one row of token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), "<u4")
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return sums.tobytes()

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing the character at ``position``."""
        chars, node, start = self.chars, 1, 0
        while node < self.slots:
            node *= 2
            if position >= start + chars[node] and chars[node + 1]:
                start += chars[node]
                node += 1
        return node - self.slots, start, start + chars[node]

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and update the sums of its ancestors."""
        node = self.slots + leaf
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node and (char_delta or token_delta):
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def stored(self, splices: Sequence[tuple[range, np.ndarray]] = ()) -> bytes:
        """Serialize the tree, replacing each leaf range in ``splices`` with its larger set of new leaves."""
        sums = np.array([self.chars, self.tokens], "<u4")
        if not splices:
            return sums.tobytes()
        parts, cursor = [], self.slots
        for replaced_range, leaves in splices:
            parts += [sums[:, cursor : self.slots + replaced_range.start], leaves]
            cursor = self.slots + replaced_range.stop
        return self.store(np.hstack([*parts, sums[:, cursor:]]))


@dataclass
class _EditRegion:
    """A range of adjacent leaves, their character span, and the edits that affect them."""

    leaves: range
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


def _normalize_edits(edits: list[dict | None] | None, length: int) -> list[Edit]:
    """Sort the edits and clamp them so that they stay within the text and do not overlap."""
    raw_edits = (
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits or []
        if edit
    )
    normalized, cursor = [], 0
    for start, end, replacement in sorted(
        edit for edit in raw_edits if None not in edit
    ):
        start = min(max(start, cursor), length)
        cursor = min(max(end, start), length)
        normalized.append((start, cursor, replacement))
    return normalized


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.leaf_at(max(edit[0] - _CONTEXT_SIZE, 0))
        last_leaf, _, end = tree.leaf_at(max(edit[1] - 1, 0))
        if not regions or first_leaf >= regions[-1].leaves.stop:
            regions.append(_EditRegion(range(first_leaf, first_leaf), start, end))
        region = regions[-1]
        region.leaves, region.end = range(region.leaves.start, last_leaf + 1), end
        region.edits.append(edit)
    return regions


def _apply_text_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _compute_word_offsets(
    texts: pa.Array, encoder: WordEncoder
) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
    """Return the character and token offsets of every word in ``texts``, and each text's range of word indices."""
    words, bounds = split_words(texts)
    sizes = (pc.utf8_length(words), encoder.encode_words(words).value_lengths())
    return np.array([lengths_to_offsets(size.to_numpy()) for size in sizes]), pairwise(
        bounds.tolist()
    )


def _build_leaves(offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.diff(offsets[:, np.append(np.arange(start, end, _WORDS_PER_LEAF), end)])


def _edit_batch(batch: pa.RecordBatch, encoder: WordEncoder) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = [SegmentTree(serialized) for serialized in batch["tree"].to_pylist()]
    if any(tree.chars[1] != len(text) for tree, text in zip(trees, texts, strict=True)):
        raise ValueError(
            "a text was changed after its tree was built; pass changes as edits"
        )
    counts_before = [tree.tokens[1] for tree in trees]
    edits = list(map(_normalize_edits, batch["edits"].to_pylist(), map(len, texts)))
    regions = list(map(_find_affected_regions, trees, edits))
    patches = [
        [
            _apply_text_edits(text, region.start, region.end, region.edits)
            for region in doc_regions
        ]
        for text, doc_regions in zip(texts, regions, strict=True)
    ]
    offsets, word_ranges = _compute_word_offsets(
        pa.array(patches, pa.list_(pa.string())).flatten(), encoder
    )
    char_offsets, token_offsets = offsets.tolist()

    serialized_trees = []
    for tree, doc_regions in zip(trees, regions, strict=True):
        splices = []
        for region, (start, end) in zip(doc_regions, word_ranges, strict=False):
            num_leaves = len(region.leaves)
            boundaries = (
                start + (end - start) * i // num_leaves for i in range(num_leaves + 1)
            )
            for leaf, (low, high) in zip(
                region.leaves, pairwise(boundaries), strict=True
            ):
                tree.set_leaf(
                    leaf,
                    char_offsets[high] - char_offsets[low],
                    token_offsets[high] - token_offsets[low],
                )
            if end - start > num_leaves * _MAX_WORDS_PER_LEAF:
                splices.append((region.leaves, _build_leaves(offsets, start, end)))
        serialized_trees.append(tree.stored(splices))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": [
                _apply_text_edits(text, 0, len(text), doc_edits)
                for text, doc_edits in zip(texts, edits, strict=True)
            ],
            "tree": serialized_trees,
            "n_tokens": [tree.tokens[1] for tree in trees],
            "n_tokens_before": counts_before,
            "n_edits": [len(doc_edits) for doc_edits in edits],
            "n_chars_encoded": [sum(map(len, doc_patches)) for doc_patches in patches],
        }
    )


def build_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a segment tree for each document and return ``doc_id, text, tree, n_tokens``."""

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.encode)
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            offsets, word_ranges = _compute_word_offsets(batch["text"], encoder)
            leaves = [_build_leaves(offsets, start, end) for start, end in word_ranges]
            batch = batch.append_column(
                "tree", pa.array(map(SegmentTree.store, leaves), pa.binary())
            )
            yield batch.append_column(
                "n_tokens", pa.array([tokens.sum() for _, tokens in leaves], pa.int64())
            )

    return docs.select(doc_id(), doc_text()).mapInArrow(build_batches, _TREES_SCHEMA)


def apply_edits(trees: DataFrame, edits: Column, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``edits`` to ``trees``, adding the columns ``n_tokens_before, n_edits, n_chars_encoded``.

    ``edits`` is an array of ``start, end, replacement``, with positions in code points of the original text. Edits
    are sorted by those three fields and clamped so that they stay within the text and do not overlap earlier edits.
    A null replacement deletes the span, and an edit with a null position is skipped.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.encode)
        return (
            _edit_batch(batch, encoder)
            for batch in split_batches_by_size(batches, _SLICE_BYTES)
        )

    typed_edits = edits.cast(
        "array<struct<start: long, end: long, replacement: string>>"
    ).alias("edits")
    schema = (
        f"{_TREES_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long"
    )
    return trees.select("doc_id", "text", "tree", typed_edits).mapInArrow(
        edit_batches, schema
    )


def apply_edit_table(
    trees: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Like ``apply_edits``, but apply rows of ``doc_id, start, end, replacement`` to every tree with a matching id."""
    edits_by_doc = edits.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "replacement")).alias("edits")
    )
    joined = trees.select("doc_id", "text", "tree").join(edits_by_doc, "doc_id", "left")
    return apply_edits(joined, col("edits"), vocabulary)


def regex_replace_edits(pattern: str, replacement: str) -> Column:
    """Return the edits that replace every match of ``pattern`` in ``text`` with ``replacement``."""
    spans = find_spans(col("text"), pattern)
    return transform(
        spans, lambda span: struct(span["start"], span["end"], lit(replacement))
    )


def tokens_after_tidying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after collapsing line breaks and extra whitespace to single spaces."""
    vocabulary = Vocabulary.load()
    trees = build_trees(read_table(spark, data_dir, "documents"), vocabulary)
    return apply_edits(
        trees, regex_replace_edits(COLLAPSIBLE_WHITESPACE_PATTERN, " "), vocabulary
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_tidied"),
        "n_edits",
        "n_chars_encoded",
    )
