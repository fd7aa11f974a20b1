from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, raise_error, when

from locusflow.sources import saved
from locusflow.sources.saved import Outputs, SavedTable
from locusflow.storage.scratch import (
    bucketed_versions,
    low_footprint_settings,
    shared_folder,
    stage,
    stage_bucketed,
    workspace,
)
from tests.support import get_executed_plan, sorted_tuples


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_returns_latest_overwrite_plus_later_appends(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    table.append(spark.range(9, 10))
    assert ids(table.read()) == [5, 6, 9]
    assert ids(snapshot_df) == [0, 1]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2), version=1)
    assert ids(table.read()) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(4).filter(
        when(col("id") < 3, True).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1]


def test_build_once_rebuilds_only_when_success_marker_is_missing(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    [marker] = tmp_path.glob("*/_SUCCESS")
    marker.unlink()
    for build in (lambda: spark.range(3), lambda: pytest.fail("built again")):
        reopened_table = SavedTable(spark, str(tmp_path))
        assert ids(reopened_table.build_once(build)) == [0, 1, 2]


def test_partitioned_table_supports_empty_writes_and_partition_pruning(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), "id long, day long", partition_by=["day"])
    table.append(spark.range(0).withColumn("day", col("id")))
    assert table.read().isEmpty()
    for start in (0, 4):
        table.append(spark.range(start, start + 4).withColumn("day", col("id") % 2))
    # Corrupt the day=0 files so the reads below fail unless that partition is pruned.
    for file in tmp_path.glob("*/day=0/*.parquet"):
        file.write_bytes(b"unreadable")
    assert ids(table.read().filter("day = 1")) == [1, 3, 5, 7]
    assert ids(table.written_in(3).filter("day = 1")) == [5, 7]


def test_parquet_readers_see_latest_successful_save_after_failed_rerun(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.save("numbers", spark.range(3))
    outputs.save("numbers", spark.range(5, 7))
    with pytest.raises(Exception, match="stop"):
        outputs.save("numbers", spark.range(4).filter(isnull(raise_error("stop"))))
    for read in (spark.read.parquet, pq.read_table):
        assert sorted_tuples(read(outputs.folder("numbers"))) == [(5,), (6,)]
    assert ids(
        spark.read.parquet(*map(str, tmp_path.glob("_superseded/numbers/*")))
    ) == [0, 1, 2]


def test_interrupted_swap_is_completed_on_next_access(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, str(tmp_path))
    original_move = saved.move
    outputs.save("numbers", spark.range(3))

    def move_then_raise(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(saved, "move", move_then_raise)
        outputs.save("numbers", spark.range(5, 7))
    assert ids(outputs.read("numbers")) == [5, 6]


def test_writer_expires_own_old_versions_and_retains_those_from_earlier_runs(
    spark, tmp_path
):
    SavedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SavedTable(spark, str(tmp_path))
    for size in range(2, 8):
        table.replace(spark.range(size))
    assert SavedTable(spark, str(tmp_path)).versions() == [1, 5, 6, 7]


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as stage_temp:
        temp_df = stage_temp(spark.range(3))
        staged_df = stage(temp_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )
    assert ids(staged_df) == [0, 1, 2]


def test_settings_are_restored_after_last_overlapping_context_exits(spark):
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(option)
    with ExitStack() as stack:
        with low_footprint_settings(spark):
            stack.enter_context(low_footprint_settings(spark))
        assert spark.conf.get(option) != original_value
    assert spark.conf.get(option) == original_value


def test_bucketed_versions_deletes_previous_version_and_leaves_no_catalog_table(spark):
    def has_files(df):
        return any(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    with bucketed_versions(spark, "id") as write_version:
        first_df = write_version(spark.range(9))
        second_df = write_version(first_df.filter("id < 3"))
        assert ids(second_df) == [0, 1, 2] and not has_files(first_df)
        assert not spark.catalog.listTables()
    assert not has_files(second_df)


@pytest.mark.usefixtures("as_if_large")
def test_join_shuffles_only_unbucketed_side(spark):
    joined_df = stage_bucketed(spark.range(40), "id").join(spark.range(0, 80, 10), "id")
    assert get_executed_plan(joined_df).count("Exchange") == 1
    assert ids(joined_df) == [0, 10, 20, 30] and not spark.catalog.listTables()


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = stage(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cluster_without_checkpoint_dir_raises():
    # Stub a session running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
