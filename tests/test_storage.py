"""Tests for output folders, keyed table upserts and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import get_physical_plan
from tillscope import scratch
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import create_literal_table


def rows(spark, **values):
    return create_literal_table(spark, values.items(), "key string, value int")


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, tmp_path)
    output.write_table("table", rows(spark, a=1, b=2))
    assert output.write_table("table", rows(spark, c=3)).collect() == [("c", 3)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upsert_keeps_latest_records_and_rejects_existing_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(spark, a=5, b=1), version=9)
    for _ in range(2):
        table.upsert(rows(spark, a=2, c=3))
        assert sorted(table.read().collect()) == [("a", 2), ("b", 1), ("c", 3)]
    assert table.read(only=rows(spark, a=0).select("key")).collect() == [("a", 2)]
    with pytest.raises(ValueError, match="already at version 11"):
        table.upsert(rows(spark, a=0), version=11)


def test_small_key_filter_is_pushed_down_to_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(spark, b=1, a=5))
    assert "EqualTo(key,a)" in get_physical_plan(
        table.read(only=rows(spark, a=0).select("key"))
    )


def test_stale_updates_are_ignored_before_and_after_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], newest_by="value", changes_per_snapshot=2
    )
    for batch in ({"a": 5}, {"a": 4, "b": 1}, {"a": 3, "b": 2}):
        table.upsert(rows(spark, **batch))
    current_df = table.read()
    assert sorted(current_df.collect()) == [("a", 5), ("b", 2)]
    scanned_dirs = {
        "/".join(Path(path).parts[-3:-1]) for path in current_df.inputFiles()
    }
    assert scanned_dirs == {"snapshots/version=1", "changes/version=2"}


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(spark, a=1))
    table.upsert(rows(spark, a=2, lost=2))
    (tmp_path / "changes" / "version=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [("a", 1)]
    table.upsert(rows(spark, a=3))
    assert (table.latest_version(), table.read().collect()) == (1, [("a", 3)])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(OutputFolder(spark).root).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
