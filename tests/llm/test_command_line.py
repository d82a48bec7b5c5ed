"""Tests for the corpus report CLI."""

from footfall.llm.__main__ import main
from tests.llm.support import make_documents_df
from tests.support import collect_sorted


def test_cli_writes_report(spark, tmp_path):
    make_documents_df(spark, [(1, "hello world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "token-round-trip",
            "--data-dir",
            str(tmp_path),
            "--output",
            str(tmp_path / "tokens"),
        ],
        spark,
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "tokens")).select("doc_id", "n_tokens")
    ) == [(1, 2)]
