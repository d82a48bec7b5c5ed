"""Detect secrets with fixed patterns and a battery of randomness tests, in one pass of built-in expressions.

A candidate is a long run of key-like characters, and its encoding is the smallest alphabet that contains it. The
tests measure its distance from uniform draws over that alphabet: chi-squared over the symbols and over their
classes, a runs test above and below the median symbol, and serial correlation.

The tests have little power on short strings. The distance of an ordinary string from random grows with the square
root of its length, which gives each candidate a p-value: the probability that an ordinary string of that length
looks at least as random. The Benjamini-Hochberg procedure then controls the false discovery rate per document.

Null or empty texts have no secrets, and long texts are not truncated. Rows are processed independently, so null ids
and duplicate rows pass through, and empty input produces empty output. Spans with the same start are listed in
``SECRET_KINDS`` order.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    greatest,
    lit,
    position,
    regexp_extract,
    replace,
    sha2,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.llm.corpus import doc_id, read_table, doc_text
from footfall.llm.spans import bind, find_spans, mask_spans, exclusive_scan

SECRET_KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

# Fixed patterns: a value assigned to a credential-like name, a cloud access key, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6

# Twenty or more key characters with optional padding, excluding plain words and numbers.
_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{20}})(?!(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_KEY_CHAR_CLASS})){_KEY_CHAR_CLASS}++={{0,2}}"

# The symbol classes of hexadecimal, Base32, Base36, Base62 and both forms of Base64, smallest alphabet first.
_ENCODINGS = (
    (digits, "abcdef"),
    (digits, "ABCDEF"),
    ("234567", ascii_uppercase),
    (digits, ascii_lowercase),
    (digits, ascii_uppercase),
    (digits, ascii_uppercase, ascii_lowercase),
    ("+/", digits, ascii_uppercase, ascii_lowercase),
    ("-_", digits, ascii_uppercase, ascii_lowercase),
)
# Square root of the chi-squared quantile (six degrees of freedom) that one random string in 10,000 exceeds.
_MAX_RANDOM_DISTANCE = 27.86**0.5
# Names, paths and phrases are assumed to be at least this far from random, per square root of their length.
_ORDINARY_DRIFT = 0.9


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _detect_encoding(token: Column) -> Column:
    """Return the symbol classes of the first encoding that matches ``token``, or null if none does."""
    cases = (
        (token.rlike(f"^[{''.join(classes)}]+$"), lit(list(classes)))
        for classes in _ENCODINGS
    )
    return coalesce(*(when(is_match, classes) for is_match, classes in cases))


def _chi_squared(token: Column, bins: Column, alphabet_size: Column) -> Column:
    """Compute Pearson's chi-squared of ``token`` against uniform draws, over ``bins`` that partition the alphabet."""

    def bin_term(bin_symbols: Column, length: Column) -> Column:
        observed = _array_sum(
            transform(
                split(bin_symbols, ""),
                lambda symbol: length - F.length(replace(token, symbol)),
            )
        )
        expected = length / alphabet_size * F.length(bin_symbols)
        return (observed - expected) ** 2 / expected

    return bind(
        F.length(token),
        lambda length: _array_sum(
            transform(bins, lambda bin_symbols: bin_term(bin_symbols, length))
        ),
    )


def _serial_dependence_score(centred: Column, alphabet_size: Column) -> Column:
    """Return the sum of the squared z-scores of the runs test and the serial correlation test."""
    num_pairs = F.size(centred) - 1
    products = zip_with(
        F.slice(centred, 1, num_pairs),
        F.slice(centred, 2, num_pairs),
        lambda x, y: x * y,
    )

    def sum_squared_scores(values: Column) -> Column:
        runs_stat = _array_sum(transform(values, lambda product: signum(product)))
        serial_stat = _array_sum(values) * 12 / (alphabet_size**2 - 1)
        return (runs_stat**2 + serial_stat**2) / num_pairs

    return bind(products, sum_squared_scores)


def distance_from_random(token: Column) -> Column:
    """Return the square root of the summed test statistics: about 2 for a random string, null if no encoding fits."""

    def compute_distance(classes: Column, alphabet: Column) -> Column:
        size = F.length(alphabet)
        centred = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - (size + 1) / 2
        )
        uniformity = sqrt(2 * _chi_squared(token, split(alphabet, ""), size)) - sqrt(
            2 * size - 3
        )
        return sqrt(
            reduce(
                add,
                [
                    uniformity**2,
                    _chi_squared(token, classes, size),
                    score_dependence(centred, size),
                ],
            )
        )

    def score_dependence(centred: Column, alphabet_size: Column) -> Column:
        return bind(
            centred, lambda values: _serial_dependence_score(values, alphabet_size)
        )

    return bind(
        _detect_encoding(token),
        lambda classes: bind(
            array_join(classes, ""),
            lambda alphabet: compute_distance(classes, alphabet),
        ),
    )


def _find_random_spans(text: Column, false_discovery_rate: float) -> Column:
    def add_p_value(span: Column) -> Column:
        p_value = bind(replace(span["match"], lit("=")), compute_p_value)
        return struct(
            p_value.alias("p_value"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    def compute_p_value(token: Column) -> Column:
        accepted_distance = bind(
            distance_from_random(token),
            lambda distance: when(distance <= _MAX_RANDOM_DISTANCE, distance),
        )
        z_score = accepted_distance - _ORDINARY_DRIFT * sqrt(F.length(token))
        # Logistic approximation of the normal CDF, from Bowling et al. (2009).
        return coalesce(
            bind(z_score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3))),
            lit(1.0),
        )

    def apply_benjamini_hochberg(ranked_spans: Column) -> Column:
        step = false_discovery_rate / greatest(F.size(ranked_spans), lit(1))
        passing_ranks = transform(
            ranked_spans,
            lambda span, index: when(span["p_value"] <= (index + 1) * step, index + 1),
        )
        return F.slice(ranked_spans, 1, coalesce(array_max(passing_ranks), lit(0)))

    return bind(
        sort_array(transform(find_spans(text, _CANDIDATE_PATTERN), add_p_value)),
        apply_benjamini_hochberg,
    )


def find_secret_spans(text: Column, false_discovery_rate: float = 0.05) -> Column:
    """Return ``kind, start, end`` for every secret in ``text``, sorted by start.

    Random-looking strings contained in a fixed-pattern match are not reported separately.
    """

    def label_spans(kind: str, spans: Column) -> Column:
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), rank, span["end"].alias("end")
            ),
        )

    def has_min_value_length(span: Column) -> Column:
        return (
            F.length(regexp_extract(span["match"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    def to_finding(span: Column, max_prev_end: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        finding = struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )
        return when((kind != "random") | (span["end"] > max_prev_end), finding)

    all_spans = concat(
        label_spans(
            "assign",
            F.filter(find_spans(text, _ASSIGNMENT_PATTERN), has_min_value_length),
        ),
        label_spans("access", find_spans(text, _ACCESS_KEY_PATTERN)),
        label_spans("hex", find_spans(text, _HEX_PATTERN)),
        label_spans("random", _find_random_spans(text, false_discovery_rate)),
    )
    findings = bind(
        sort_array(all_spans),
        lambda spans: zip_with(
            spans, exclusive_scan(spans["end"], greatest), to_finding
        ),
    )
    return array_compact(findings)


def find_secrets(docs_df: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id, spans`` for every row. Other columns are ignored."""
    spans = bind(doc_text(), lambda text: find_secret_spans(text, false_discovery_rate))
    return docs_df.select(doc_id(), spans.alias("spans"))


def mask_secrets(
    docs_df: DataFrame, mask: str = MASK, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each secret with ``mask`` and update ``n_chars`` if present. Null texts stay null."""
    masked_text = bind(
        doc_text(),
        lambda text: mask_spans(
            text, find_secret_spans(text, false_discovery_rate), mask
        ),
    )
    docs_df = docs_df.withColumn("text", when(col("text").isNotNull(), masked_text))
    if "n_chars" not in docs_df.columns:
        return docs_df
    return docs_df.withColumn(
        "n_chars",
        coalesce(F.length("text").cast(docs_df.schema["n_chars"].dataType), "n_chars"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, a digest of the fixed-pattern spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    ]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts[:-1],
        sha2(format_spans(filter_by_kind(*SECRET_KINDS[:-1])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        counts[-1],
    )
