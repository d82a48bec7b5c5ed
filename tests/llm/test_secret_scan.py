"""Test the secret scanner against reference regular expressions. All keys and passwords here are synthetic."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from footfall.llm import secret_scan
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import collect_sorted

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
FRAGMENTS = [
    "Token",
    "API_KEY",
    "paſſword",
    "secret",
    ": ",
    *'=" 😀\nx',
    "AKIA",
    "A7" * 8,
    "c0ffee" * 2,
]
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2",
    "the_quick_brown_fox_jumps_over",
    "usr/local/lib/python3/site-packages",
    "how-to-bake-sourdough-bread-2024",
    "MAXIMUM_CONNECTION_RETRY_COUNT",
    "Donaudampfschifffahrtsgesellschaft",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aB3xaB3xaB3xaB3xaB3xaB3xaB3x",
    "31415926535897932384626",
    base64.b64encode(random_text(1, 500).encode()).decode(),
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in PATTERNS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_fixed_patterns_match_reference_on_sample_corpus_and_edge_cases(
    spark, tmp_path, sample_texts
):
    rng = random.Random(8)
    fuzzed_docs = [
        (-doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(1, 400)
    ]
    rows = [
        *sample_texts.items(),
        *EDGE_CASE_DOCS,
        *fuzzed_docs,
        (-999, "é token=abcdef " * 3_000),
    ]
    rows.append((-998, "token=token: abcdefg"))
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(
        secret_scan.document_secrets(spark, str(tmp_path)).drop("n_random")
    )
    pattern_matches = [
        (*row, ",".join(span for span in spans.split(",") if "random" not in span))
        for *row, spans in actual
    ]
    assert pattern_matches == sort_rows(reference_scan(*row) for row in rows)


def test_randomness_distance_matches_reference_formulas(spark):
    token = "".join(random.Random(1).choices(BASE62, k=50))
    codes = np.array([BASE62.index(symbol) for symbol in token])
    symbol_chi2 = ((np.bincount(codes, minlength=62) - 50 / 62) ** 2).sum() / (50 / 62)
    expected_counts = np.array([10, 26, 26]) * 50 / 62
    class_chi2 = (
        (np.histogram(codes, [0, 10, 36, 62])[0] - expected_counts) ** 2
        / expected_counts
    ).sum()
    runs_z = (np.count_nonzero(np.diff(codes >= 31)) - 49 / 2) / np.sqrt(49 / 4)
    serial_z = (
        np.mean((codes[1:] - 30.5) * (codes[:-1] - 30.5))
        / np.arange(62).var()
        * np.sqrt(49)
    )
    expected_distance = np.sqrt(
        (np.sqrt(2 * symbol_chi2) - 11) ** 2 + class_chi2 + runs_z**2 + serial_z**2
    )
    distance_df = make_documents_df(spark, [(1, token)]).select(
        secret_scan.distance_from_random(col("text"))
    )
    assert collect_sorted(distance_df) == [(pytest.approx(expected_distance),)]


def test_detects_random_keys_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [32, 40, 64, 2_000] * 10
    ]
    rows = enumerate(
        f"see 😀 {candidate} here" for candidate in [*keys, *NON_SECRET_STRINGS]
    )
    spans = [
        doc_spans
        for _, doc_spans in collect_sorted(
            secret_scan.find_secrets(make_documents_df(spark, rows))
        )
    ]
    hits = [
        doc_spans == [{"kind": "random", "start": 6, "end": 6 + len(key)}]
        for key, doc_spans in zip(keys, spans)
    ]
    assert np.mean(hits) >= 0.95
    assert spans[len(keys) :] == [[]] * len(NON_SECRET_STRINGS)


def test_fdr_control_flags_only_long_keys_among_many_candidates(spark):
    short_key, long_key = (
        "".join(random.Random(3).choices(BASE62, k=length)) for length in (20, 64)
    )
    rows = [
        (1, short_key),
        (2, " ".join([short_key, *NON_SECRET_STRINGS * 9])),
        (3, " ".join([long_key, *NON_SECRET_STRINGS * 9])),
    ]
    secrets_df = secret_scan.find_secrets(
        make_documents_df(spark, rows), false_discovery_rate=0.2
    )
    assert collect_sorted(secrets_df.select("doc_id", size("spans"))) == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_masks_overlapping_secrets_without_python_udf_or_shuffle(spark, capsys):
    cases = {
        f'😀 token = "{"ab12" * 8}" and AKIA{"Z" * 16}': '😀 [SECRET]" and [SECRET]',
        "passwd=hunter22, " * 300: "[SECRET], " * 300,
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    masked_df = secret_scan.mask_secrets(
        make_documents_df(spark, enumerate(cases)).withColumn("n_chars", lit(0))
    )
    assert masked_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
    expected = [
        (doc_id, text, len(text or "")) for doc_id, text in enumerate(cases.values())
    ]
    assert collect_sorted(masked_df.select("doc_id", "text", "n_chars")) == expected
    masked_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_empty_input(spark):
    assert collect_sorted(secret_scan.find_secrets(make_documents_df(spark, []))) == []
