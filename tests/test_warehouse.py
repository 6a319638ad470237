"""Check that table writes are atomic, idempotent per token, and leave existing files intact."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from marketflow.errors import ConcurrentWriteError, MissingTableError
from marketflow.schemas import TableSpec
from marketflow.session import TABLE_SETTINGS, create_literal_df
from marketflow.sources.files import HadoopFileSystem
from marketflow.sources.scratch import get_scratch_dir, staged
from marketflow.sources.warehouse import Warehouse
from tests.support import values

NOTES_SPEC = TableSpec(
    "notes", "A table to test with", {"id": "int", "text": "string"}, key=("id",)
)


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path).table(NOTES_SPEC)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, NOTES_SPEC.columns, rows)


def read_note_rows(table):
    return values(table.read(), "id", "text")


def test_reading_missing_table_raises_unless_missing_ok(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.read(missing_ok=True).dtypes == list(NOTES_SPEC.columns.items())


def test_create_persists_schema_and_description(table, tmp_path):
    table.create()
    (marker,) = tmp_path.glob("notes/*/_table.json")
    assert NOTES_SPEC.description in marker.read_text()
    assert table.stored_columns() == NOTES_SPEC.columns and read_note_rows(table) == []


def test_drafts_are_appended_once_without_listing_table_dir(
    table, notes, tmp_path, monkeypatch
):
    original_children = HadoopFileSystem.children
    listed_dirs = []

    def record_listing(fs, directory):
        listed_dirs.append(Path(directory).name)
        return original_children(fs, directory)

    df = notes((0, "a"), (2, "b"), (3, "unused")).selectExpr("*", "id AS piece")
    with table.drafts(df, "piece", 4) as drafts, monkeypatch.context() as patch:
        assert not table.exists()
        patch.setattr(HadoopFileSystem, "children", record_listing)
        for index in (0, 1, 2, 0):
            table.append(drafts[index], f"batch.{index}")
    assert NOTES_SPEC.name not in listed_dirs
    assert read_note_rows(table) == [(0, "a"), (2, "b")]
    assert not list(tmp_path.glob("_drafts/notes/*"))


def test_replace_between_draft_appends_preserves_both(table, notes):
    df = notes((0, "a"), (1, "b")).selectExpr("*", "id AS piece")
    with table.drafts(df, "piece", 2) as drafts:
        table.append(drafts[0])
        table.replace(table.read())
        table.append(drafts[1])
    assert read_note_rows(table) == [(0, "a"), (1, "b")]


def test_failed_write_leaves_table_unchanged(table, notes):
    table.replace(notes((1, "old")))
    failing_df = notes((2, "new")).selectExpr(
        "id", "string(raise_error('disk full')) AS text"
    )
    for write in (table.replace, table.append, table.upsert):
        with pytest.raises(SparkRuntimeException):
            write(failing_df, "batch-1")
        assert read_note_rows(table) == [(1, "old")]
    table.append(notes((2, "new")), "batch-1")
    assert read_note_rows(table) == [(1, "old"), (2, "new")]


def test_files_without_commit_marker_are_ignored(table, notes, tmp_path):
    table.replace(notes((1, "old")))
    notes((2, "new")).write.parquet(f"{tmp_path}/notes/00000002-full-unfinished")
    assert read_note_rows(table) == [(1, "old")]


def test_append_is_idempotent_per_token_after_replace(table, notes):
    table.append(notes((1, "first")), "batch-1")
    table.replace(table.read())
    retry_df = table.append(notes((1, "second")), "batch-1")
    table.append(notes((2, "other")), "batch-11")
    assert values(retry_df, "text") == ["first"]
    assert read_note_rows(table) == [(1, "first"), (2, "other")]


def test_reads_have_snapshot_isolation(table, notes):
    table.replace(notes((1, "old")))
    snapshot_df = table.read()
    table.replace(notes((1, "new")))
    table.drop()
    assert values(snapshot_df, "text") == ["old"]
    assert not table.exists() and len(table.obsolete_folders()) == 2


def test_upsert_writes_incrementally_and_read_returns_latest_per_key(
    spark, table, notes, tmp_path
):
    table.replace(notes((1, "a"), (2, "b")))
    table.upsert(notes((2, "c"), (3, "d")))
    table.append(notes((4, "e")))
    table.upsert(notes((2, None), (4, "f")))
    table.upsert(notes((3, "g")))
    assert read_note_rows(table) == [(1, "a"), (2, None), (3, "g"), (4, "f")]
    row_counts = [
        pq.read_table(commit_dir).num_rows
        for commit_dir in sorted((tmp_path / "notes").iterdir())
    ]
    assert row_counts == [2, 2, 1, 2, 1]

    overlay_table = Warehouse.for_output(
        spark, tmp_path / "a-layer", start_from=tmp_path
    ).table(NOTES_SPEC)
    overlay_table.upsert(notes((3, "h")))
    assert read_note_rows(overlay_table) == [(1, "a"), (2, None), (3, "h"), (4, "f")]


def test_empty_batch_adds_no_files(table, notes, tmp_path):
    table.append(notes())
    paths_before = set(tmp_path.rglob("*"))
    assert (
        table.append(notes(), "batch-1").isEmpty()
        and table.upsert(notes(), "batch-1").isEmpty()
    )
    assert table.exists() and set(tmp_path.rglob("*")) == paths_before


def test_append_does_not_scan_previous_commits(table, notes, tmp_path, monkeypatch):
    for version in range(1, 1441):
        commit_dir = tmp_path / "notes" / f"{version:08d}-append-batch{version}"
        commit_dir.mkdir(parents=True)
        (commit_dir / "_table.json").touch()
    checked_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda *args: checked_paths.append(args[1]) or original_exists(*args),
    )
    table.append(notes((1, "a")), "next")
    assert (
        len(checked_paths) < 10
        and (tmp_path / "notes" / "00001441-append-next").exists()
    )


def test_warehouse_applies_only_unset_table_settings(spark, tmp_path):
    session = spark.newSession()
    overridden_key, *other_keys = TABLE_SETTINGS
    session.conf.set(overridden_key, "TIMESTAMP_MILLIS")
    for key in other_keys:
        session.conf.unset(key)
    Warehouse(session, tmp_path)
    settings = {key: session.conf.get(key) for key in TABLE_SETTINGS}
    assert settings == TABLE_SETTINGS | {overridden_key: "TIMESTAMP_MILLIS"}


def test_concurrent_append_conflicts_with_replace_but_not_append(
    table, notes, spark, tmp_path
):
    concurrent_writer = Warehouse(spark, tmp_path).table(NOTES_SPEC)
    original_conform = table._conform

    def conform_with_concurrent_append(df):
        concurrent_writer.append(notes((9, "rival")))
        return original_conform(df)

    table._conform = conform_with_concurrent_append
    table.append(notes((1, "mine")))
    with pytest.raises(ConcurrentWriteError):
        table.replace(notes((2, "rewritten")))
    assert read_note_rows(concurrent_writer) == [
        (1, "mine"),
        (9, "rival"),
        (9, "rival"),
    ]


def test_output_warehouse_overlays_base_without_modifying_it(spark, tmp_path, notes):
    base_table = Warehouse(spark, tmp_path / "base").table(NOTES_SPEC)
    base_table.replace(notes((1, "base")))
    output = Warehouse.for_output(
        spark, tmp_path / "output", start_from=tmp_path / "base"
    )
    output.table(NOTES_SPEC).append(notes((2, "added")))
    reopened = Warehouse(spark, tmp_path / "output")
    assert read_note_rows(reopened.table(NOTES_SPEC)) == [(1, "base"), (2, "added")]
    output.table(NOTES_SPEC).drop()
    assert not output.table(NOTES_SPEC).exists() and read_note_rows(base_table) == [
        (1, "base")
    ]
    with pytest.raises(ValueError, match="already starts from"):
        Warehouse.for_output(
            spark, tmp_path / "output", start_from=tmp_path / "elsewhere"
        )


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, notes):
    with staged(notes((1, "a"))) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists() and file.parent.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
