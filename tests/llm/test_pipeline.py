"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq

import corpus_pipeline
from footfall.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, samples):
    sample = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    words = " ".join(row["text"] for row in sample if row["lang"] == "en").split()[::-1]
    original_text = " ".join(words[:400])
    other_text = " ".join(words[400:800])
    injected_docs = {
        -9: original_text,
        -8: original_text.replace(" ", "\n"),
        -7: f"{original_text} the end",
        # Dummy password for testing.
        -6: f"{other_text} password: hunter2hunter2",
        -5: "123 456",
        -4: None,
        -3: "",
        None: " ".join(words[800:]),
    }
    rows = [tuple(row.values()) for row in sample] + [
        (*row, None, None, None) for row in injected_docs.items()
    ] * 2
    docs = input_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    remaining_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage_input, docs = docs, materialize(stage(spark, docs, str(samples)), name)
        remaining_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted(docs.select("doc_id"))
            if doc_id in injected_docs
        ]

    assert remaining_ids["language_id"] == [None, None, -9, -9, -8, -8, -7, -7, -6, -6]
    assert remaining_ids["exact_dedup"] == [None, -9, -7, -6]
    assert remaining_ids["near_dedup"] == remaining_ids["secret_scan"] == [None, -9, -6]
    [(text, n_chars)] = collect_sorted(
        stage_input.filter("doc_id = -6").select("text", "n_chars")
    )
    assert text.endswith(f"{words[799]} [SECRET]")
    assert n_chars == len(text)
    assert collect_sorted(docs.filter("piece = 0").select("doc_id")) == collect_sorted(
        stage_input.select("doc_id")
    )
    assert stage_input.count() >= 0.8 * len(sample)


def test_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns[:7] == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted(packed) == []
