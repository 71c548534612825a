"""Tests that store writes are atomic, rewrite only affected partitions and never delete files."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import day, create_df, write_tables
from tests.comparison import assert_rows_equal
from tests.stops import run_with_commit_limit
from tickerloom import Store, scratch
from tickerloom.sources.store import MissingTableError
from tickerloom.sources.views import run_sql
from tickerloom.tables import PRICE, TableSpec

NOTES_TABLE = TableSpec(
    "notes", "id bigint, year int, text string", key=("id", "year"), partition_by="year"
)
ROWS = [(1, 2023, "a"), (2, 2024, "b"), (3, 2024, None)]


@pytest.fixture
def notes(spark, store):
    store.replace(NOTES_TABLE, create_df(spark, NOTES_TABLE, ROWS))
    return store


def get_partition_files(store, year):
    return {
        path for path in store.read(NOTES_TABLE).inputFiles() if f"part={year}" in path
    }


def test_missing_table_raises_and_new_table_is_empty(store):
    with pytest.raises(MissingTableError):
        store.read(NOTES_TABLE)
    store.create(NOTES_TABLE)
    assert store.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.types.items())
    assert store.read(NOTES_TABLE).isEmpty()


def test_create_is_noop_for_existing_table(notes):
    notes.create(NOTES_TABLE)
    assert_rows_equal(notes.read(NOTES_TABLE), ROWS)


def test_append_matches_columns_by_name(spark, notes):
    notes.append(
        NOTES_TABLE, create_df(spark, "year int, id int", [(2025, 4), (None, 5)])
    )
    assert_rows_equal(
        notes.read(NOTES_TABLE), [*ROWS, (4, 2025, None), (5, None, None)]
    )


@pytest.mark.parametrize("change", [Store.append, Store.replace, Store.upsert])
def test_unknown_columns_are_rejected(spark, notes, change):
    with pytest.raises(ValueError, match="txet"):
        change(
            notes,
            NOTES_TABLE,
            create_df(spark, "id bigint, year int, txet string", [(1, 2023, "x")]),
        )


def test_upsert_overwrites_with_nulls_and_rewrites_only_affected_partitions(
    spark, notes
):
    files_before = {year: get_partition_files(notes, year) for year in (2023, 2024)}
    notes.upsert(
        NOTES_TABLE, create_df(spark, NOTES_TABLE, [(2, 2024, None), (4, 2024, "d")])
    )
    assert_rows_equal(
        notes.read(NOTES_TABLE), [ROWS[0], (2, 2024, None), ROWS[2], (4, 2024, "d")]
    )
    assert get_partition_files(notes, 2023) == files_before[2023]
    assert not get_partition_files(notes, 2024) & files_before[2024]


def test_insert_missing_inserts_and_returns_only_new_keys(spark, notes):
    inserted_df = notes.insert_missing(
        NOTES_TABLE, create_df(spark, NOTES_TABLE, [(1, 2023, "x"), (1, 2024, "y")])
    )
    assert_rows_equal(inserted_df, [(1, 2024, "y")])
    assert_rows_equal(notes.read(NOTES_TABLE), [*ROWS, (1, 2024, "y")])


def test_update_changes_matching_rows_only(notes):
    notes.update(NOTES_TABLE, {"text": F.upper("text")}, where=F.col("text") != "a")
    assert_rows_equal(notes.read(NOTES_TABLE), [ROWS[0], (2, 2024, "B"), ROWS[2]])


def test_update_can_move_a_row_to_another_partition(notes):
    notes.update(NOTES_TABLE, {"year": F.lit(2024)}, where=F.col("id") == 1)
    assert_rows_equal(notes.read(NOTES_TABLE), [(1, 2024, "a"), *ROWS[1:]])


def test_delete_can_empty_a_partition(spark, notes):
    notes.delete(NOTES_TABLE, create_df(spark, "id bigint", [(1,)]))
    assert_rows_equal(notes.read(NOTES_TABLE), ROWS[1:])


def test_read_prunes_unmatched_partitions(spark, notes):
    assert_rows_equal(
        notes.read(NOTES_TABLE, near=create_df(spark, "year int", [(2023,), (1999,)])),
        ROWS[:1],
    )


def test_failed_write_leaves_table_unchanged(notes):
    with pytest.raises(Exception, match="disk full"):
        notes.update(
            NOTES_TABLE, {"text": F.raise_error("disk full")}, where=F.col("id") == 2
        )
    assert_rows_equal(notes.read(NOTES_TABLE), ROWS)


def test_uncommitted_write_is_not_visible(spark, notes):
    assert not run_with_commit_limit(
        0, lambda: notes.replace(NOTES_TABLE, create_df(spark, NOTES_TABLE, ROWS[:1]))
    )
    assert_rows_equal(notes.read(NOTES_TABLE), ROWS)
    assert len(notes.unused_folders(NOTES_TABLE)) == 1


def test_second_concurrent_writer_fails_to_commit(spark, notes):
    def append_concurrently(existing_df):
        notes.append(
            NOTES_TABLE, create_df(spark, NOTES_TABLE, [(9, 2024, "first writer")])
        )
        return existing_df

    with pytest.raises(FileExistsError):
        notes.rewrite(NOTES_TABLE, append_concurrently)
    assert notes.read(NOTES_TABLE).count() == 4


def test_replace_preserves_earlier_snapshots_and_files(spark, notes, tmp_path):
    snapshot_df = notes.read(NOTES_TABLE)
    files_before = set(tmp_path.rglob("*"))
    notes.replace(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(7, 2024, "new")]))
    assert_rows_equal(snapshot_df, ROWS)
    assert files_before <= set(tmp_path.rglob("*"))
    assert len(notes.unused_folders(NOTES_TABLE)) == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, notes):
    notes.append(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(4, 2024, "d")]))
    files_2023 = get_partition_files(notes, 2023)
    notes.compact(NOTES_TABLE)
    assert (
        get_partition_files(notes, 2023),
        len(get_partition_files(notes, 2024)),
    ) == (files_2023, 1)
    assert_rows_equal(notes.read(NOTES_TABLE), [*ROWS, (4, 2024, "d")])
    unused_dirs = [
        folder.removeprefix("file:") for folder in notes.unused_folders(NOTES_TABLE)
    ]
    assert len(unused_dirs) == 2
    assert not any(
        folder in file
        for folder in unused_dirs
        for file in notes.read(NOTES_TABLE).inputFiles()
    )


def test_append_is_idempotent_per_batch_id(spark, store):
    for batch_id in ("0", "0", "1", "1"):
        store.append(
            NOTES_TABLE,
            create_df(spark, NOTES_TABLE, [(int(batch_id), 2024, None)]),
            batch_id,
        )
    assert_rows_equal(store.read(NOTES_TABLE).select("id"), [(0,), (1,)])


def test_writing_to_clone_leaves_source_exports_unchanged(spark, tmp_path):
    source = Store(spark, write_tables(tmp_path / "exports", {NOTES_TABLE: ROWS}))
    clone = source.clone(str(tmp_path / "clone"), [NOTES_TABLE])
    clone.upsert(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(1, 2023, "z")]))
    assert_rows_equal(clone.read(NOTES_TABLE), [(1, 2023, "z"), *ROWS[1:]])
    assert_rows_equal(source.read(NOTES_TABLE), ROWS)
    assert [path.name for path in (tmp_path / "exports").iterdir()] == ["notes.parquet"]


def test_copied_store_reads_its_own_files(spark, notes, tmp_path):
    copied_store = Store(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "with space")
    )
    assert_rows_equal(copied_store.read(NOTES_TABLE), ROWS)
    assert not set(copied_store.read(NOTES_TABLE).inputFiles()) & set(
        notes.read(NOTES_TABLE).inputFiles()
    )


def test_surrogate_keys_are_preserved_on_update_and_assigned_on_insert(spark, store):
    first_date = day("2025-01-02")
    second_date = day("2025-01-03")
    store.replace(PRICE, create_df(spark, PRICE, [(7, 1, first_date)]))
    closes = [(1, first_date, 1.0), (1, second_date, 2.0)]
    store.upsert(
        PRICE, create_df(spark, "company_id bigint, date date, close double", closes)
    )
    updated_row, inserted_row = run_sql(
        store, "SELECT price_id FROM price ORDER BY date"
    ).collect()
    assert updated_row.price_id == 7
    assert inserted_row.price_id > 7


def make_fake_session(master, configured_dir):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: configured_dir}
    )


def test_local_mode_creates_and_reuses_default_checkpoint_dir():
    session = make_fake_session("local[2]", None)
    assert scratch.get_checkpoint_root(session) == scratch.get_checkpoint_root(session)
    assert Path(scratch.get_checkpoint_root(session)).is_dir()


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_root(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(make_fake_session("yarn", None))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def is_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = scratch.materialize(spark.range(5))
    with scratch.scratch_scope():
        inner_df = scratch.materialize(outer_df)
        assert is_on_disk(inner_df)
    assert is_on_disk(outer_df) and not is_on_disk(inner_df)
    assert Path(scratch.get_checkpoint_root(spark)).name in outer_df.inputFiles()[0]
