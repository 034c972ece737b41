"""Tests for atomic multi-table transactions and checkpoint folder configuration."""

import shutil
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.session import run_concurrently, session_settings
from kerbside.sources import warehouse as storage
from kerbside.sources.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    get_checkpoint_folder,
    short_lived_steps,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def counts(spark):
    return lambda **values: make_df(spark, "key string, n int", values.items())


def test_writes_are_visible_to_other_readers_only_after_commit(warehouse, counts):
    with warehouse.transaction() as txn:
        txn.append("left", counts(a=1))
        txn.append("right", counts(b=2))
        assert collect_sorted_rows(txn.read("left")) == [("a", 1)]
        assert warehouse.snapshot().names == []
    assert warehouse.snapshot().names == ["left", "right"]


def test_failed_transaction_rolls_back_tables_and_metadata(warehouse, counts):
    with warehouse.transaction() as txn:
        txn.append("counts", counts(a=1))
    with pytest.raises(ConnectionError), warehouse.transaction() as txn:
        txn.replace("counts", counts(b=2))
        txn.notes["done"] = True
        raise ConnectionError
    assert collect_sorted_rows(warehouse.read("counts")) == [("a", 1)]
    assert warehouse.snapshot().notes == {}


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, counts):
    with warehouse.transaction() as txn:
        txn.append("counts", counts(a=1))
    snapshot_df = warehouse.read("counts")
    with warehouse.transaction() as txn:
        txn.replace("counts", snapshot_df.selectExpr("key", "n + 1 AS n"))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(warehouse.read("counts")) == [("a", 2)]


def test_concurrent_write_conflict_fails_second_commit(warehouse, counts):
    with pytest.raises(FileExistsError), warehouse.transaction() as slower_txn:
        slower_txn.append("counts", counts(slower=1))
        with warehouse.transaction() as faster_txn:
            faster_txn.append("counts", counts(faster=1))
    assert collect_sorted_rows(warehouse.read("counts")) == [("faster", 1)]


@pytest.mark.parametrize("n_untouched, is_rewritten", [(1, True), (500, False)])
def test_upserts_match_reference_dict_and_avoid_rewriting_large_tables(
    warehouse, counts, n_untouched, is_rewritten
):
    expected = {f"untouched{i}": i for i in range(n_untouched)} | {"e": 0}
    with warehouse.transaction() as txn:
        txn.upsert("counts", counts(**expected), ["key"])
    (base_folder,) = txn.folders("counts")
    for step in range(storage.MAX_PATCHES + 4):
        updates, deleted_key = {"abcd"[step % 4]: step}, "abcde"[step * 2 % 5]
        expected = {
            key: n for key, n in expected.items() if key != deleted_key
        } | updates
        with warehouse.transaction() as txn:
            txn.upsert(
                "counts", counts(**updates), ["key"], removed=counts(**{deleted_key: 0})
            )
        assert collect_sorted_rows(warehouse.read("counts")) == sorted(expected.items())
        assert len(warehouse.snapshot().folders("counts")) <= storage.MAX_PATCHES + 1
    assert (base_folder not in txn.folders("counts")) == is_rewritten


def test_append_rejects_schema_mismatch(warehouse, counts):
    with warehouse.transaction() as txn:
        txn.append("counts", counts(a=1))
        with pytest.raises(ValueError, match="counts holds"):
            txn.append("counts", counts(b=2).selectExpr("key", "string(n) AS n"))


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(storage.MissingTable, match="no table rides"):
        warehouse.read("rides")


def test_compaction_preserves_rows_and_does_not_affect_incremental_reads(
    warehouse, counts
):
    for key in "abc":
        with warehouse.transaction() as txn:
            txn.append("counts", counts(**{key: 1}))
    before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.compact("counts")
        txn.append("counts", counts(d=1))
    after = warehouse.snapshot()
    assert collect_sorted_rows(after.read("counts"), "key") == [
        (key,) for key in "abcd"
    ]
    assert collect_sorted_rows(after.added_after("counts", before.version)) == [
        ("d", 1)
    ]
    assert warehouse.unused_folders() == before.folders("counts")


@pytest.mark.parametrize("n_commits", [0, 1, 2, 3, 8, 1000])
def test_latest_commit_is_found_without_listing_commit_log(
    warehouse, tmp_path, monkeypatch, n_commits
):
    commits_dir = tmp_path / "warehouse" / "_commits"
    commits_dir.mkdir(parents=True)
    for version in range(1, n_commits + 1):
        (commits_dir / f"{version:010d}.json").write_text("{}")
    monkeypatch.setattr(warehouse.commits, "names", None)
    assert warehouse.snapshot().version == n_commits


def test_compaction_sorts_keyed_table_within_files(warehouse, counts):
    with warehouse.transaction() as txn:
        for keys in ("zebra", "quick"):
            txn.upsert("counts", counts(**dict.fromkeys(keys, 1)).coalesce(1), ["key"])
        txn.compact("counts")
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in warehouse.read("counts").inputFiles()
    ]
    assert sum(map(len, keys_per_file)) == 10
    assert all(keys == sorted(keys) for keys in keys_per_file)


def test_copied_warehouse_reads_its_own_files(spark, warehouse, counts, tmp_path):
    with warehouse.transaction() as txn:
        txn.append("counts", counts(a=1))
    warehouse_copy = storage.Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    )
    assert collect_sorted_rows(warehouse_copy.read("counts")) == [("a", 1)]
    assert all("/copy/" in file for file in warehouse_copy.read("counts").inputFiles())
    assert warehouse_copy.unused_folders() == []


def test_unused_folders_excludes_in_progress_transaction(warehouse, counts):
    with suppress(ConnectionError), warehouse.transaction() as failed_txn:
        failed_txn.append("counts", counts(a=1))
        assert warehouse.unused_folders() == []
        raise ConnectionError
    with warehouse.transaction() as txn:
        txn.append("counts", counts(a=1))
    assert warehouse.unused_folders() == failed_txn.folders("counts")


@pytest.fixture
def named_folder(spark, tmp_path) -> Iterator[Path]:
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        yield tmp_path


def test_materialise_writes_to_configured_checkpoint_folder(counts, named_folder):
    assert collect_sorted_rows(materialise(counts(a=1))) == [("a", 1)]
    assert len(list(named_folder.rglob("step-*"))) == 1


def test_only_short_lived_checkpoints_are_cleaned_up(spark, counts, named_folder):
    long_lived_df = materialise(counts(a=1))
    with short_lived_steps(spark):
        run_concurrently(
            spark,
            lambda: materialise(long_lived_df),
            lambda: materialise(long_lived_df),
        )
        assert len(list(named_folder.rglob("step-*"))) == 3
    assert collect_sorted_rows(materialise(long_lived_df)) == [("a", 1)]
    assert len(list(named_folder.rglob("step-*"))) == 2


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(spark)
