"""Tests for text file sources, Kafka records, upserts and scratch storage."""

from types import SimpleNamespace
from unittest import mock

import pytest

from footfall.cli import main
from footfall.session import changed_settings
from footfall.sources import files, scratch, sinks, topics
from footfall.sources.lines import list_files, read_lines
from footfall.sources.tables import (
    LINES_SCHEMA,
    TOPIC_MESSAGES,
    StreamReadOptions,
    Table,
    read_output,
)
from tests.support import timestamp_at, list_data_files, collect_sorted, make_df


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {number}" * (number % 4) for number in range(3000)],
        "b.csv": ["x", "", "é"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    actual = [
        (path.rpartition("/")[2], *line)
        for path, *line in collect_sorted(read_lines(session, str(tmp_path)))
    ]
    assert actual == [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]


def test_line_numbering_does_not_shuffle_text(spark, inbox, capsys):
    inbox.add_lines("a", "b")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        read_lines(spark, inbox.source).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert "Sort" not in plan


def test_read_lines_opens_only_requested_files(spark, tmp_path):
    (tmp_path / "new 100%.csv").write_text("x\n")
    # Synthetic, deliberately corrupt file: opening it would fail the read.
    (tmp_path / "old.csv.gz").write_text("not compressed")
    [(new_path,), (_,)] = collect_sorted(list_files(spark, str(tmp_path)))
    assert collect_sorted(read_lines(spark, str(tmp_path), only_files=[new_path])) == [
        (new_path, 1, "x")
    ]


def test_kafka_consumer_and_producer_options():
    read_options = StreamReadOptions(batch_limit=500)
    assert topics.consumer_options(
        "kafka://one:9092,two:9092", ["a", "b"], "latest", read_options
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert "subscribePattern" in topics.consumer_options(
        "kafka://one:9092", [], "earliest"
    )
    assert topics.producer_options("kafka://one:9092") == {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.acks": "all",
    }
    assert not topics.is_broker("/data/messages")
    with pytest.raises(ValueError, match="name=value"):
        topics.producer_options("kafka://one:9092", ["kafka.acks"])


def test_kafka_publish_passes_client_options_without_counting_lines(spark, inbox):
    writes = []

    def stub_writer(records_df):
        writes.append((collect_sorted(records_df), writer := mock.Mock()))
        return writer

    inbox.add_lines("a", "b")
    command = [
        "load",
        "publish",
        "--source",
        inbox.source,
        "--topic",
        "t",
        "--destination",
        "kafka://one:9092",
    ]
    with mock.patch.object(type(spark.range(0)), "write", property(stub_writer)):
        main([*command, "--client-options", "kafka.client.id=a=b"], spark)
    [(records, writer)] = writes
    assert records == [("t", None, b"a"), ("t", None, b"b")]
    options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.acks": "all",
        "kafka.client.id": "a=b",
    }
    assert (
        writer.mock_calls
        == mock.call.format("kafka").options(**options).save().call_list()
    )


def test_job_reads_from_kafka_with_client_options(spark, inbox, tmp_path):
    records_table = Table(
        "records",
        "topic string, value binary, partition int, offset bigint, timestamp timestamp",
    )
    inbox.add_rows(records_table, ("t", b"line", 3, 40, timestamp_at(0)))
    reader = mock.Mock()
    load = reader.format.return_value.options.return_value.load
    load.return_value = spark.readStream.schema(records_table.schema).parquet(
        inbox.source
    )
    path_args = [
        "--source",
        "kafka://one:9092",
        "--output",
        inbox.output,
        "--restart",
        str(tmp_path / "restart"),
    ]
    option_args = "--until caught-up --topics t --client-options kafka.group.id=web minPartitions=8".split()
    with mock.patch.object(type(spark), "readStream", reader):
        main(["stream", "topic-landing", *path_args, *option_args], spark)

    expected = {
        "kafka.bootstrap.servers": "one:9092",
        "startingOffsets": "earliest",
        "subscribe": "t",
    }
    expected |= {"kafka.group.id": "web", "minPartitions": "8"}
    assert (
        reader.mock_calls
        == mock.call.format("kafka").options(**expected).load().call_list()
    )
    landed_df = inbox.job().read(
        "messages", "partition_no bigint, msg_offset bigint, line_text string"
    )
    assert collect_sorted(landed_df) == [(3, 40, "line")]


def test_lines_round_trip_through_kafka_records(spark):
    lines_df = make_df(spark, LINES_SCHEMA, [("f", 1, ""), ("f", 2, " 商品,\t")])
    produced_df = topics.to_kafka_records(topics.lines_to_messages(lines_df, "t"))
    assert produced_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]

    broker_rows = [
        (*record, 0, offset, timestamp_at(0))
        for offset, record in enumerate(collect_sorted(produced_df))
    ]
    schema = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(spark, schema, broker_rows)
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, TOPIC_MESSAGES.schema, []).dtypes
    assert collect_sorted(
        topics.messages_to_lines(messages_df, "t").select("line_text")
    ) == collect_sorted(lines_df.select("line_text"))


def test_upsert_loses_no_rows_after_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    schema = "part int, key string, value int"
    path = str(tmp_path / "table")

    def upsert(*rows):
        sinks.upsert(
            make_df(spark, schema, rows), path, "part", sinks.replace_by_keys(["key"])
        )

    def delete_partition_and_crash(*_):
        for file in list_data_files(f"{path}/part=1"):
            file.unlink()
        raise RuntimeError("staged crash")

    upsert((1, "a", 1), (1, "b", 1), (2, "c", 1))
    assert not list_data_files(f"{path}.staging")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged crash"
    ):
        patch.setattr(sinks, "replace_partitions", delete_partition_and_crash)
        upsert((1, "a", 2))
    upsert((1, "a", 3))
    upsert((2, "d", 1))
    assert collect_sorted(read_output(spark, path, schema)) == [
        (1, "a", 3),
        (1, "b", 1),
        (2, "c", 1),
        (2, "d", 1),
    ]


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        [scoped_file, *_] = scratch.materialize(outer_df, "passing").inputFiles()
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/footfall/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
