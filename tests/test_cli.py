"""Test the command-line interface."""

import pytest

from footfall.cli import main
from footfall.streaming.rankings import ITEM_RANKING_SCHEMA
from tests.support import collect_sorted, epoch_ms_at, shop_event, shop_line


def test_stream_command_passes_options_to_job(spark, inbox, tmp_path):
    inbox.add_lines(shop_line(1, item=5), shop_line(2, item=6))
    path_args = [
        "--source",
        inbox.source,
        "--output",
        inbox.output,
        "--restart",
        str(tmp_path / "restart"),
    ]
    options = (
        "--until end-of-input --top 1 --window-size 10000 --window-slide 5000".split()
    )
    main(["stream", "hot-items", *path_args, *options], spark)
    assert collect_sorted(inbox.job().read("ranking", ITEM_RANKING_SCHEMA)) == [
        (epoch_ms_at(5), 1, 5, 1),
        (epoch_ms_at(10), 1, 5, 1),
    ]


def test_load_command_writes_accepted_and_quarantined_rows(spark, inbox):
    inbox.add_lines(shop_line(1), " " + shop_line(2))
    main(
        [
            "load",
            "behavior-ingest",
            "--source",
            inbox.source,
            "--output",
            inbox.output,
            "--no-trim",
        ],
        spark,
    )
    assert collect_sorted(
        spark.read.parquet(inbox.output).select("line_no", "status")
    ) == [(1, "accepted"), (2, "quarantined")]


def test_analyze_command_prints_or_writes_results(spark, data_dir, tmp_path, capsys):
    command = ["analyze", "daily-site-visitors", "--data-dir", data_dir]
    main(command, spark)
    main([*command, "--output", str(tmp_path / "result")], spark)
    assert (
        len(capsys.readouterr().out.splitlines())
        == spark.read.parquet(str(tmp_path / "result")).count()
        > 0
    )


def test_recommend_command_loads_model_saved_by_train_command(
    spark, inbox, tmp_path, capsys
):
    inbox.add_events(
        shop_event(1, user=1, item=5),
        shop_event(1, user=2, item=6),
        shop_event(86_400, user=2, item=7),
    )
    model_args = ["--path", str(tmp_path / "model")]
    main(
        [
            "model",
            "train-recommender",
            "--events",
            inbox.source,
            "--cutoff",
            "2024-01-02",
            *model_args,
        ],
        spark,
    )
    main(["model", "recommend", *model_args], spark)
    assert sorted(
        line.rpartition(",")[0] for line in capsys.readouterr().out.splitlines()
    ) == ["1,1,6", "2,1,5"]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("", "--output, --restart"),
        ("--output o --restart r --bitmap-size 100", "power of two"),
    ],
)
def test_invalid_options_are_reported_before_spark_starts(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["stream", "bitmap-visitors", "--source", "in", *options.split()])
    assert complaint in capsys.readouterr().err
