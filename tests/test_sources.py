"""Tests for atomic directory writes, scratch storage and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from placemill.sources.files import write_atomically_if_absent
from placemill.sources.incremental import BatchTable, KeyedTable
from placemill.sources.scratch import materialize, scratch_scope, get_shared_folder
from placemill.sources.tables import split_into_deliveries


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("made-up power cut")

    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(OSError):
        write_atomically_if_absent(spark, f"{tmp_path}/batch=1", write_then_fail)
    assert table.read().isEmpty()
    table.append(1, spark.range(2))
    table.append(1, spark.range(9))
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 2


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_input_dir(materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_reads_every_version_across_snapshots(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, key=["key"], snapshot_every=2)
    states = [
        {1: "a", 2: "b"},
        {1: "a", 3: None},
        {},
        {2: "c", 3: None},
        {2: "d"},
        {1: "a", 2: "d"},
    ]
    for batch, state in enumerate(states):
        df = spark.createDataFrame(list(state.items()), schema)
        table.merge(batch, df, replacing=table.read(before=batch))
    assert len(list((tmp_path / "snapshots").glob("batch=*"))) == 2
    for batch, state in enumerate(states):
        assert sorted(table.read(before=batch + 1).collect()) == sorted(state.items())


def test_counters_are_deleted_at_zero(spark, tmp_path):
    schema = "key string, amount bigint"
    table = KeyedTable(spark, str(tmp_path), schema, key=["key"])
    table.add(0, spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], schema))
    table.add(1, spark.createDataFrame([("a", -1), ("b", -1), ("c", 4)], schema))
    assert sorted(table.read().collect()) == [("a", 1), ("c", 4)]


def test_deliveries_contain_every_row_exactly_once_in_order(awkward):
    deliveries = split_into_deliveries(awkward.frame("poi_changes"), "received_at", 3)
    timestamps = [
        sorted(row.received_at for row in delivery.collect()) for delivery in deliveries
    ]
    assert all(timestamps)
    assert sum(timestamps, []) == sorted(
        row.received_at for row in awkward.rows("poi_changes")
    )
