"""Run a corpus report on a directory of tables: ``python -m footfall.llm NAME --data-dir D --output O``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import (
    byte_pairs,
    exact_copies,
    languages,
    near_copies,
    neighbours,
    packing,
    repeated_passages,
    secret_scan,
    token_counts,
    url_filter,
)
from footfall.session import build_session
from footfall.sources.scratch import scratch_scope

REPORTS = (
    repeated_passages.repeated_passages,
    exact_copies.exact_copies,
    near_copies.near_copy_classes,
    neighbours.embedding_neighbours,
    byte_pairs.token_round_trip,
    token_counts.tokens_after_tidying,
    languages.document_languages,
    secret_scan.document_secrets,
    url_filter.url_verdicts,
    packing.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write one report as Parquet, creating a SparkSession if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(
        "footfall.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for report in REPORTS:
        command = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__.replace("``", "")
        )
        command.add_argument(
            "--data-dir",
            required=True,
            help="folder with documents, embeddings or pages",
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(report=report)
    parsed = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        parsed.report(spark, parsed.data_dir).write.parquet(parsed.output)


if __name__ == "__main__":
    main()
