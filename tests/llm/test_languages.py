"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import languages
from footfall.llm.languages import LanguageNetwork
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)
from tests.support import collect_sorted, make_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ("abc", "cde", "efg"), "down": ("cba", "edc", "gfe")}


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (doc_id, random_text(doc_id, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for doc_id in range(20)
    ]
    edge_cases = [
        *[rows[0]] * 500,
        (None, None, "empty"),
        (1, "12 34", "digits"),
        (2, "unlabelled", None),
    ]
    return languages.train_network(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows + edge_cases)),
        sample_rows=30,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = LanguageNetwork.fit([b"ab", b"cd", b"ef"], ["x", "y", "z"], steps=0)
    weights = [
        values.astype(np.float64) for values in list(vars(untrained).values())[1:]
    ]
    network = LanguageNetwork(untrained.languages, *weights)
    windows = rng.integers(9, size=(128, 3, 4))
    targets = np.arange(3)

    def compute_loss():
        logits = network.logits(windows)
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits.diagonal())

    for values, gradient in zip(
        weights, network.gradients(windows, targets), strict=True
    ):
        max_grad_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        values.flat[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_index], rel=1e-3
        )


def test_prediction_uses_full_text(spark, network):
    prefix = random_text(1, 2_000, SYLLABLES["up"])
    body = random_text(2, 20_000, SYLLABLES["down"])
    predictions = collect_sorted(
        languages.identify_languages(
            make_documents_df(spark, [(1, prefix), (2, f"{prefix} {body}")]), network
        )
    )
    assert network.languages == ("down", "up")
    assert [row[:2] for row in predictions] == [(1, "up"), (2, "down")]


def test_identifies_and_filters_edge_case_docs(spark, network):
    docs = make_documents_df(spark, [*EDGE_CASE_DOCS, (7, "12 + 😀")])
    predictions = collect_sorted(languages.identify_languages(docs, network))
    assert len(predictions) == len(EDGE_CASE_DOCS) + 1
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (None, 7, 901, 902, 903)
    ]
    assert all(0.5 <= score <= 1 for _, lang, score in predictions if lang != "und")
    filtered = languages.filter_by_language_score(docs, network)
    assert (filtered.columns, filtered.count()) == (
        ["doc_id", "text", *CONFLICTING_COLUMNS],
        len(predictions) - 5,
    )


def test_untrained_network_predicts_und_and_drops_only_texts_without_letters(spark):
    untrained = languages.train_network(make_df(spark, LABELLED_SCHEMA, []))
    docs = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert collect_sorted(languages.identify_languages(docs, untrained)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted(
        languages.filter_by_language_score(docs, untrained).select("doc_id")
    ) == [(1,)]
    assert (
        collect_sorted(
            languages.identify_languages(make_documents_df(spark, []), untrained)
        )
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            random_text(doc_id, 9),
            "hidden" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "seen",
        )
        for doc_id in range(-20, 20)
    ]
    make_df(spark, LABELLED_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = collect_sorted(languages.document_languages(spark, str(tmp_path)))
    assert predictions == [
        (doc_id, lang == "hidden", "seen", 1.0) for doc_id, _, lang in rows
    ]


def test_sample_corpus_held_out_accuracy(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    predictions = collect_sorted(languages.document_languages(spark, corpus_dir))
    assert [doc_id for doc_id, *_ in predictions] == sorted(labels)
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
