"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over the byte embeddings of a fixed-length window, max-pooled, and fed to a
softmax over the languages. Each text is split into consecutive windows whose logits are averaged, weighted by window
length. The network is trained on a bounded sample, and inference requires no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    crc32,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from footfall.llm.batches import enumerate_parts, flatten_to_bytes
from footfall.llm.corpus import doc_id, read_table, doc_text

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_FILTER_WIDTHS = np.repeat([1, 2, 3, 4], 12)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8
_PADDING_ID = 256
_BATCH_SIZE = 64
_EXCERPT_BYTES = 1_024
_LEARNING_RATE = 0.02
# All filters share one weight matrix, so narrower filters are masked to zero beyond their width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_DIM)[:, None] < _FILTER_WIDTHS
)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte ids of shape (position, window, max filter width), padded from ``ends`` onwards."""
    positions = starts + np.arange(_WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    byte_ids = np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), _PADDING_ID
    )
    return sliding_window_view(byte_ids, _MAX_FILTER_WIDTH, axis=0)


@dataclass(frozen=True)
class LanguageNetwork:
    """Network weights and the language label of each output class."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, excerpts: Sequence[bytes], labels: Sequence[str], steps: int, seed: int = 0
    ) -> LanguageNetwork:
        """Train with Adam on random windows of ``excerpts``, truncating about half to generalize to short texts."""
        rng = np.random.default_rng(seed)
        languages, targets = np.unique(np.array(labels, object), return_inverse=True)
        num_filters = len(_FILTER_WIDTHS)
        initial_weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, len(languages))),
            np.zeros(len(languages)),
        )
        weights = [weight.astype(np.float32) for weight in initial_weights]
        network = cls(tuple(languages), *weights)
        if not network.languages:
            return network
        data, offsets = flatten_to_bytes(pa.array(excerpts, pa.binary()))
        moments = [np.zeros((2, *weight.shape), np.float32) for weight in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(len(targets), size=_BATCH_SIZE)
            lengths = np.minimum(
                rng.integers(8, 2 * _WINDOW_BYTES, _BATCH_SIZE), np.diff(offsets)[rows]
            )
            starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths + 1)
            gradients = network.gradients(
                _extract_windows(data, starts, starts + lengths), targets[rows]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, (first_moment, second_moment), gradient in zip(
                weights, moments, gradients, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(windows, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )
        return (patches @ self.filters).reshape(_WINDOW_BYTES, -1, len(_FILTER_WIDTHS))

    def _pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the per-language logits for each window."""
        return self._pool(self._convolve(windows)) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean cross-entropy gradient for each weight array. Only max-pooled positions contribute."""
        rows = np.arange(len(targets))
        feature_maps = self._convolve(windows)
        features = self._pool(feature_maps)
        d_logits = _softmax(features @ self.output + self.output_bias)
        d_logits[rows, targets] -= 1
        d_logits /= len(targets)
        d_features = d_logits @ self.output.T * (features > 0)
        pooled_ids = windows[feature_maps.argmax(axis=0), rows[:, None]]
        patches = self.embedding[pooled_ids].reshape(*features.shape, -1)
        d_filters = np.einsum("wfp,wf->pf", patches, d_features) * _FILTER_MASK
        d_patches = (d_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        d_embedding = np.column_stack(
            [
                np.bincount(pooled_ids.ravel(), grad, _PADDING_ID + 1)
                for grad in d_patches.T
            ]
        )
        return (
            d_embedding,
            d_filters,
            d_features.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred, score`` for each full text: the most probable language, with ties broken by name."""
        data, offsets = flatten_to_bytes(texts)
        lengths = np.diff(offsets)
        rows, window_indices = enumerate_parts(-(-lengths // _WINDOW_BYTES))
        starts = offsets[rows] + window_indices * _WINDOW_BYTES
        ends = offsets[rows + 1]
        weights = np.minimum(ends - starts, _WINDOW_BYTES) / lengths[rows]
        logits = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            np.add.at(
                logits,
                rows[batch],
                self.logits(_extract_windows(data, starts[batch], ends[batch]))
                * weights[batch, None],
            )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probabilities = _softmax(logits[lengths > 0])
            labels[lengths > 0] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[lengths > 0] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _has_letter() -> Column:
    return doc_text().rlike(r"\p{L}")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Documents with a null id are never held out."""
    return coalesce(crc32(doc_id().cast("string").cast("binary")) % 4 == 2, lit(False))


def train_network(
    docs: DataFrame,
    sample_rows: int = 8_000,
    max_languages: int = 256,
    steps: int = 600,
) -> LanguageNetwork:
    """Train on ``text`` and ``lang`` of at most ``sample_rows`` distinct texts, roughly balanced across languages.

    Each text contributes a 1 KiB excerpt at a hash-derived offset, which bounds the data collected to the driver.
    Rows with a null language or no letters are skipped. Only the ``max_languages`` most frequent labels are learned.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        col("lang").cast("string"), doc_text().cast("binary").alias("text")
    )
    labelled = labelled.withColumn("hash", xxhash64("text"))
    counts = labelled.groupBy("lang").agg(approx_count_distinct("hash").alias("texts"))
    lang_counts = dict(
        counts.orderBy(desc("texts"), "lang").limit(max_languages).collect()
    )
    if not lang_counts:
        return LanguageNetwork.fit([], [], steps)
    # Find the per-language quota that fills the sample, given that rare languages have fewer texts than the quota.
    quota = bisect_left(
        range(sample_rows),
        sample_rows,
        key=lambda cap: np.minimum([*lang_counts.values()], cap).sum(),
    )
    # Estimate each text's rank within its language from its hash to avoid a sort.
    count_map = map_from_arrays(
        lit(list(lang_counts)), lit([float(count) for count in lang_counts.values()])
    )
    approx_rank = (
        pmod("hash", lit(1 << 52)) / (1 << 52) * try_element_at(count_map, "lang")
    )
    start = pmod(F.hash("hash"), greatest(length("text") - _EXCERPT_BYTES, lit(0)) + 1)
    excerpt = substring("text", start + 1, lit(_EXCERPT_BYTES))
    candidates = labelled.filter(approx_rank < quota).select(
        approx_rank.alias("place"), "lang", excerpt.alias("excerpt")
    )
    sample = candidates.distinct().orderBy("place", "lang").limit(sample_rows).collect()
    return LanguageNetwork.fit(
        [bytes(row.excerpt) for row in sample], [row.lang for row in sample], steps
    )


def _predict_language(network: LanguageNetwork) -> Column:
    predict_udf = arrow_udf(
        lambda texts: network.predict(texts), "lang_pred string, score double"
    )
    return predict_udf(when(_has_letter(), doc_text()).otherwise(""))


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, predicted only from its full, untruncated text.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the network has no
    languages. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    return docs.select(doc_id(), _predict_language(network).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, network: LanguageNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose language score is at least ``min_score``, preserving all columns.

    Texts with no letters are always dropped. If the network has no languages, all other rows are kept.
    """
    if not network.languages:
        return docs.filter(_has_letter())
    return docs.filter(
        _has_letter() & (_predict_language(network)["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the documents marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_network(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
