"""Test that output table writes are atomic, idempotent and leave unrelated data unchanged."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillstream.jobs.checks import RowCountError, expect_row_count
from tillstream.session import temporary_setting
from tillstream.sources import scratch, tables
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.inputs import split_into_batches, stream_table
from tillstream.sources.logs import MAX_UNCOMPACTED_BATCHES_KEY, TimePartitionedLog
from tillstream.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tillstream.streaming.consumers import ArchiveJob

ID_FORMAT = Parquet("id bigint")
PARTITIONED_SCHEMA = "key string, value int, part string"


def run_with_rename_failure(monkeypatch, fail_after: int, write_fn) -> bool:
    """Run a write, injecting a failure after `fail_after` successful renames. Return whether it was triggered."""
    original_rename = Folder.rename_to
    allowed_renames = iter(range(fail_after))

    def rename_or_fail(source: Folder, target: Folder) -> None:
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename_to", rename_or_fail)
        try:
            write_fn()
        except InterruptedError:
            return True
    return False


def test_failed_append_is_not_visible_and_can_be_retried(spark, folder):
    table = AppendTable(folder / "with space, and comma", ID_FORMAT)
    with pytest.raises(PySparkException):
        table.append(
            "a",
            spark.range(100, numPartitions=4).filter(
                F.isnull(F.assert_true(F.col("id") < 99))
            ),
        )
    assert not table.exists()
    for _ in range(2):
        table.append("a", spark.range(100))
    assert table.labels() == ["a"]
    assert table.read().count() == 100


def test_snapshot_replace_is_atomic(spark, folder):
    table = SnapshotTable(folder, ID_FORMAT)
    table.replace(spark.range(5))
    with pytest.raises(RowCountError):
        table.replace(spark.range(3), check=expect_row_count(4))
    assert table.read().count() == 5
    table.replace(spark.range(7, 9), check=expect_row_count(2))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(folder.path))
        == [(7,), (8,)]
    )


def test_repeated_replace_retains_two_snapshots(spark, folder, tmp_path):
    for version in range(10):
        SnapshotTable(folder / "table", ID_FORMAT).replace(
            spark.range(version + 1, numPartitions=1)
        )
    assert len(list(tmp_path.rglob("part-*"))) == 2


def test_replace_preserves_files_from_other_runs_and_writers(
    spark, folder, tmp_path, monkeypatch
):
    table = SnapshotTable(folder / "table", ID_FORMAT)
    table.replace(spark.range(1))
    monkeypatch.setattr(tables, "_OWN", "_run-later")
    for _ in range(3):
        table.replace(spark.range(2))
    assert [
        collect_sorted_rows(spark.read.parquet(path)) for path in table.retired()
    ] == [[(0,)]]

    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        SnapshotTable(folder, ID_FORMAT).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("renames", range(2))
def test_interrupted_replace_preserves_previous_snapshot(
    spark, folder, monkeypatch, renames
):
    table = SnapshotTable(folder / "table", ID_FORMAT)
    table.replace(spark.range(5))
    assert run_with_rename_failure(
        monkeypatch, renames, lambda: table.replace(spark.range(3))
    )
    assert table.read().count() == 5
    table.replace(spark.range(3))
    assert spark.read.parquet(table.folder.path).count() == 3


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_partition_overwrite_is_atomic(spark, folder, monkeypatch, renames):
    table = PartitionedTable(folder, Parquet(PARTITIONED_SCHEMA, ("part",)))
    old_rows, new_rows = ([("a", value, "x"), ("b", value, "y")] for value in (1, 2))
    table.replace_partitions("1", create_df(spark, old_rows, PARTITIONED_SCHEMA))
    assert run_with_rename_failure(
        monkeypatch,
        renames,
        lambda: table.replace_partitions(
            "2", create_df(spark, new_rows, PARTITIONED_SCHEMA)
        ),
    )
    assert collect_sorted_rows(table.read()) == (
        new_rows if table.has("2") else old_rows
    )
    table.replace_partitions("2", create_df(spark, new_rows, PARTITIONED_SCHEMA))
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == new_rows


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = PartitionedTable(folder, Parquet(PARTITIONED_SCHEMA, ("part",)))
    table.upsert(
        "1",
        create_df(
            spark, [("a", 1, "x"), (None, 1, "y"), ("b", 1, "y")], PARTITIONED_SCHEMA
        ),
        ["key"],
    )
    unaffected_files = table.read([("x",)]).inputFiles()
    table.upsert(
        "2",
        create_df(spark, [(None, 2, "y"), ("c", 2, "2023")], PARTITIONED_SCHEMA),
        ["key"],
    )
    table.upsert("1", create_df(spark, [("a", 3, "x")], PARTITIONED_SCHEMA), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, 2, "y"),
        ("a", 1, "x"),
        ("b", 1, "y"),
        ("c", 2, "2023"),
    ]
    assert table.read([("x",)]).inputFiles() == unaffected_files
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == collect_sorted_rows(
        table.read()
    )

    table.replace_partitions(
        "3", create_df(spark, [], PARTITIONED_SCHEMA), emptied=[("y",), ("never",)]
    )
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("c",)]


def test_time_partitioned_log_reads_bounded_number_of_files(spark, folder):
    log = TimePartitionedLog(folder, "value bigint", timedelta(microseconds=40))
    with temporary_setting(spark, MAX_UNCOMPACTED_BATCHES_KEY, 3):
        for batch_id, start in enumerate(range(-25, 100, 10)):
            time_range, batch_df = range(start, start + 10), spark.range(
                start, start + 10, numPartitions=1
            )
            for _ in range(2):
                assert (
                    log.extend(
                        f"{batch_id:02d}",
                        batch_df.selectExpr("id AS at", "id AS value"),
                    )
                    == time_range
                )
            assert len(log.during(time_range).inputFiles()) <= 4
    assert collect_sorted_rows(log.during(range(-1, 1)), "at") == [(-1,), (0,)]
    assert collect_sorted_rows(log.during(range(-(2**60), 2**60)), "at") == [
        (micros,) for micros in range(-25, 105)
    ]


@pytest.mark.parametrize("renames", [1, 3, 4, 5])
def test_interrupted_log_compaction_does_not_duplicate_or_lose_rows(
    spark, folder, monkeypatch, renames
):
    log = TimePartitionedLog(folder, "value bigint", timedelta(days=1))

    def append_row(micros: int) -> None:
        log.append(
            str(micros), create_df(spark, [(micros, micros)], "at bigint, value bigint")
        )

    with temporary_setting(spark, MAX_UNCOMPACTED_BATCHES_KEY, 2):
        append_row(0)
        append_row(1)
        assert run_with_rename_failure(monkeypatch, renames, lambda: append_row(2))
        assert collect_sorted_rows(log.read(), "at") == [(0,), (1,)]
        append_row(2)
    assert collect_sorted_rows(log.read(), "at") == [(0,), (1,), (2,)]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_file] = scratch.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert not scratch.Folder(spark, scoped_file).exists()
    assert unscoped_df.count() == 3


def test_split_into_batches_includes_each_row_exactly_once(spark):
    df = spark.range(1000).select(F.greatest("id", F.lit(500)).alias("id"))
    batches = split_into_batches(df, F.col("id"), 4)
    assert [
        row for batch_df in batches for row in collect_sorted_rows(batch_df)
    ] == collect_sorted_rows(df)


def test_stream_table_reads_multi_file_directory(spark, data_root, folder):
    messages_df = spark.read.parquet(
        str(data_root / "sf0.001" / "topic_messages.parquet")
    )
    messages_df.repartition(3).write.parquet((folder / "topic_messages.parquet").path)
    job = ArchiveJob(folder / "job").drain(
        stream_table(spark, folder.path, "topic_messages")
    )
    assert collect_sorted_rows(job.archive.read()) == collect_sorted_rows(messages_df)


def test_write_to_few_partitions_avoids_sort(spark, folder):
    df = spark.range(70).select(
        F.lit("a").alias("key"),
        F.col("id").alias("value"),
        (F.col("id") % 7).alias("part"),
    )
    Parquet(PARTITIONED_SCHEMA, ("part",)).write(df, (folder / "parts").path)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len((folder / "parts").glob("part=*")) == 7
