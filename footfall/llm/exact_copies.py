"""Exact deduplication using composable polynomial fingerprints, verified by chunk-level comparison.

A text's fingerprint is the sum of ``byte[i] * base ** i`` modulo a prime. Each chunk contributes its local hash
multiplied by ``base`` to the power of its byte offset, so the chunks of a large document can be hashed in separate
tasks and summed. Fingerprints only identify candidates: texts are duplicates only once all their chunks match.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
Each duplicate group keeps its smallest id (the ``leader``), with null ids last. Duplicate rows are reduced to one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    substring,
    transform,
    when,
    xxhash64,
)

from footfall.llm.batches import flatten_to_bytes, to_list_array
from footfall.llm.corpus import (
    COLLAPSIBLE_WHITESPACE_PATTERN,
    ROW_KEY_TYPE,
    drop_rows,
    read_table,
    row_key,
    doc_text,
)
from footfall.operators.joins import salted_join
from footfall.operators.partitioning import force_repartition
from footfall.sources.scratch import materialize

_HASH_BASE = 1_000_003
_DUPLICATES_PER_SALT = 128


@dataclass(frozen=True)
class Fingerprinter:
    """Computes polynomial hashes in chunks of ``chunk_bytes``, modulo each of ``primes`` (all below 2 ** 31)."""

    primes: Sequence[int] = (2_147_483_647, 2_147_483_629)
    chunk_bytes: int = 1 << 16

    def chunks(self, texts_df: DataFrame) -> DataFrame:
        """Normalize ``text`` and explode it into ``chunk_no, chunk`` rows. An empty text produces one chunk."""
        normalized_df = texts_df.withColumn(
            "text", normalize_whitespace(col("text")).cast("binary")
        )
        starts = sequence(
            lit(1), greatest(F.length("text"), lit(1)), lit(self.chunk_bytes)
        )
        chunk_array = transform(
            starts, lambda start: substring("text", start, lit(self.chunk_bytes))
        )
        return normalized_df.select(
            *normalized_df.drop("text").columns,
            posexplode(chunk_array).alias("chunk_no", "chunk"),
        )

    def shifted_hashes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's size and, for each prime, its partial hash shifted by the chunk's byte offset."""
        primes = np.array(self.primes, np.int64)
        powers = np.ones((len(primes), 1), np.int64)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [
                    powers,
                    powers * self._shift(powers.shape[1])[:, None] % primes[:, None],
                ]
            )
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["chunk"])
            hashes = np.empty((len(batch), len(primes)), np.int64)
            for row, chunk_no in enumerate(batch["chunk_no"].to_pylist()):
                chunk = data[offsets[row] : offsets[row + 1]]
                local_hash = powers[:, : len(chunk)] @ chunk % primes
                hashes[row] = (
                    local_hash * self._shift(chunk_no * self.chunk_bytes) % primes
                )
            partial_hashes = to_list_array(
                hashes.ravel(), np.arange(len(batch) + 1) * len(primes)
            )
            columns = {
                "key": batch["key"],
                "chunk_no": batch["chunk_no"],
                "size": np.diff(offsets),
                "shares": partial_hashes,
            }
            yield pa.record_batch(columns)

    def _shift(self, length: int) -> np.ndarray:
        return np.array(
            [pow(_HASH_BASE, length, prime) for prime in self.primes], np.int64
        )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, COLLAPSIBLE_WHITESPACE_PATTERN, " ")


def compute_fingerprints(
    texts_df: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return ``key, repeats, fingerprint`` for each distinct ``key, text``.

    The fingerprint contains the normalized text's size in bytes and one hash per prime.
    """
    is_large = octet_length("text") > fingerprinter.chunk_bytes
    large_doc_chunks_df = force_repartition(
        fingerprinter.chunks(texts_df.filter(is_large)), "key", "chunk_no"
    )
    chunks_df = fingerprinter.chunks(texts_df.filter(~is_large)).union(
        large_doc_chunks_df
    )
    schema = f"key {ROW_KEY_TYPE}, chunk_no int, size long, shares array<long>"
    terms = [
        "size",
        *(f"shares[{index}]" for index in range(len(fingerprinter.primes))),
    ]
    # Each duplicate row contributes every term again, so divide by the number of occurrences.
    size, *sums = (
        expr(f"sum(cast({term} as decimal(20))) div count_if(chunk_no = 0)")
        for term in terms
    )
    hashes = (
        total % prime for total, prime in zip(sums, fingerprinter.primes, strict=True)
    )
    return (
        chunks_df.mapInArrow(fingerprinter.shifted_hashes, schema)
        .groupBy("key")
        .agg(
            count_if(col("chunk_no") == 0).alias("repeats"),
            array(size, *hashes).alias("fingerprint"),
        )
    )


def _find_hash_collisions(
    texts_df: DataFrame, candidates_df: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return the keys of candidates whose text differs from their group leader's.

    Groups are salted to avoid skew. The leader's chunks are replicated to every salt and sort first in each window.
    """
    num_salts = ceil(col("members") / _DUPLICATES_PER_SALT)
    is_leader = col("key") == col("leader")
    salts = when(is_leader, sequence(lit(0), num_salts - 1)).otherwise(
        array(pmod(xxhash64("key"), num_salts))
    )
    # Candidates scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    candidate_texts_df = texts_df.join(
        candidates_df.select("key", "leader", "members").hint("shuffle_hash"), "key"
    )
    chunks_df = fingerprinter.chunks(
        candidate_texts_df.dropDuplicates(["key"])
    ).withColumn("salt", explode(salts))
    window = (
        Window.partitionBy("leader", "salt", "chunk_no")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    compared_df = chunks_df.select(
        "key", (col("chunk") != first("chunk").over(window)).alias("differs")
    )
    return compared_df.filter("differs").distinct()


def find_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``key, leader, group_size`` for rows whose text occurs more than once, keyed by ``corpus.row_key``.

    Texts that share a fingerprint but differ from their leader are regrouped in the next iteration, so a
    fingerprint collision adds runtime but never causes a distinct document to be dropped.
    """
    texts_df = docs.select(row_key(), doc_text())
    pending_df = materialize(
        compute_fingerprints(texts_df, fingerprinter), "fingerprints"
    )
    confirmed_dfs = []
    while True:
        groups_df = pending_df.groupBy("fingerprint").agg(
            F.min("key").alias("leader"), F.sum("repeats").alias("members")
        )
        groups_df = materialize(
            groups_df.filter(col("members") > 1), "shared-fingerprints"
        )
        candidates_df = materialize(
            salted_join(pending_df, groups_df, groups_df.drop("leader"), "key"),
            "suspects",
        )
        collisions_df = materialize(
            _find_hash_collisions(texts_df, candidates_df, fingerprinter), "collisions"
        )
        confirmed_dfs.append(candidates_df.join(collisions_df, "key", "left_anti"))
        if collisions_df.isEmpty():
            break
        pending_df = candidates_df.join(collisions_df, "key", "left_semi").select(
            *pending_df.columns
        )
    duplicates_df = reduce(DataFrame.unionByName, confirmed_dfs)
    group_sizes_df = (
        duplicates_df.groupBy("leader")
        .agg(F.sum("repeats").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return salted_join(duplicates_df, group_sizes_df, group_sizes_df, "key").select(
        "key", "leader", "group_size"
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Keep one unmodified row per distinct text, preserving all columns. Empty input produces empty output."""
    return drop_rows(
        docs,
        find_exact_duplicates(docs, fingerprinter).filter(col("key") != col("leader")),
    )


def report_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. Other columns are ignored."""
    digests_df = docs.select(
        row_key(), sha2(normalize_whitespace(doc_text()), 256).alias("text_sha256")
    )
    digests_df = materialize(
        digests_df.withColumn("serial", monotonically_increasing_id()), "digests"
    )
    first_occurrences_df = digests_df.groupBy("key").agg(
        F.min("serial").alias("first"), count("*").alias("repeats")
    )
    duplicates_df = materialize(
        find_exact_duplicates(docs, fingerprinter).join(first_occurrences_df, "key"),
        "copies",
    )
    is_kept = (col("leader") == col("key")) & (col("serial") == col("first"))
    return salted_join(
        digests_df,
        duplicates_df,
        duplicates_df.select("key", "repeats"),
        "serial",
        "left",
    ).select(
        "key.doc_id",
        coalesce("leader", "key")["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(is_kept, lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the canonical document id and group size of each document's exact-duplicate group."""
    return report_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalized
"""
