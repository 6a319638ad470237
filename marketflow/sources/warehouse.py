"""Parquet tables stored as append-only sequences of commit directories.

Plain Parquet has no transactions, so a failed in-place overwrite loses the table. Each write
therefore goes to a new numbered directory and is committed by writing a marker file:

    store_markets.parquet                     optional initial data in plain Parquet
    store_markets/00000001-full-<token>/      full snapshot; supersedes all earlier commits
    store_markets/00000002-append-<token>/    appended rows
    store_markets/00000003-upsert-<token>/    rows upserted by key
    store_markets/00000004-drop-<token>/      dropped table; -empty- marks an empty table

Commits are atomic for readers. A write whose token is already committed is skipped, which makes
micro-batch replays idempotent. Directories are merged only by explicit compaction.
"""

import dataclasses
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from marketflow.errors import ConcurrentWriteError, ConstraintError, MissingTableError
from marketflow.operators.keyed import last_per_key
from marketflow.schemas import TableSpec, to_ddl
from marketflow.session import apply_table_settings
from marketflow.sources.files import HadoopFileSystem
from marketflow.sources.scratch import new_scratch_path

EMPTY = "empty"
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
DROP = "drop"
SUPERSEDING_KINDS = (EMPTY, FULL, DROP)
TABLE_MARKER_FILE = "_table.json"
BASE_POINTER = "_starts_from"
STAGING_DIR = "_drafts"
OUTDATED = "_outdated"


class _Part(NamedTuple):
    kind: str
    path: str


class StagedWrite(NamedTuple):
    """Rows staged in `folder`/`name` for `Table.append` to move into the target table.

    Staged writes in the same folder share a cached listing of the table's `parts` until a
    non-append write invalidates it. Listing once per staged write would take quadratic time.
    """

    folder: str
    name: str
    parts: list[_Part]


class Warehouse:
    """A collection of tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        apply_table_settings(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))
        self._finished_folders: set[str] = set()

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str | None, start_from: str | None = None
    ) -> Self:
        """Where a job writes: `output_dir`, or a new folder under spark.checkpoint.dir.

        The tables begin as those in `start_from`, which are neither copied nor changed; the output
        keeps a pointer to them and is meaningful while they stay as they are. Name the same folder
        twice to change its tables in place.
        """
        output = cls(spark, output_dir or new_scratch_path(spark))
        base_root = output.root if start_from is None else cls(spark, start_from).root
        if base_root != output.root:
            pointer_path = f"{output.root}/{BASE_POINTER}"
            if not output.files.exists(pointer_path):
                output.files.publish_text(pointer_path, base_root)
            if output.base.root != base_root:
                raise ValueError(
                    f"{output.root} already starts from {output.base.root}"
                )
        return output

    @cached_property
    def base(self) -> "Warehouse | None":
        """The base warehouse that this one is layered on, if any."""
        pointer_path = f"{self.root}/{BASE_POINTER}"
        if not self.files.exists(pointer_path):
            return None
        return Warehouse(self.spark, self.files.read_text(pointer_path))

    def table(self, spec: TableSpec) -> "Table":
        """Return a handle to a table, which need not exist yet."""
        return Table(self, spec)

    def existing(self, specs: Sequence[TableSpec]) -> list[TableSpec]:
        """Return the specs whose tables exist."""
        return [spec for spec in specs if self.table(spec).exists()]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(spec).read()


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the current snapshot of a table in the warehouse at `data_dir`."""
    return Warehouse(spark, data_dir).read(spec)


class Table:
    """A warehouse table. Appends may run concurrently; other writes require exclusive access."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._folder = f"{warehouse.root}/{spec.name}"
        self._drafts = f"{warehouse.root}/{STAGING_DIR}/{spec.name}"
        self._with_lineage = {**spec.columns, **spec.lineage}

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return bool(self._live_parts())

    def read(self, lineage: bool = False, missing_ok: bool = False) -> DataFrame:
        """Read the current snapshot with the declared schema; later writes don't affect it."""
        parts = self._live_parts() if missing_ok else self._existing_parts()
        columns = self._with_lineage if lineage else self.spec.columns
        df = self._scan(
            [part.path for part in parts if part.kind in (FULL, APPEND)], columns
        )
        upsert_paths = (part.path for part in parts if part.kind == UPSERT)
        # Within a warehouse, directory names sort chronologically.
        for _, paths in groupby(upsert_paths, key=lambda path: path.rpartition("/")[0]):
            updates_df = self._scan([*paths], columns).selectExpr(
                "*", "_metadata.file_path AS _file"
            )
            latest_df = last_per_key(updates_df, self.spec.key, ["_file"]).drop("_file")
            df = latest_df.unionByName(
                df.join(updates_df, list(self.spec.key), "left_anti")
            )
        return df

    def stored_columns(self) -> dict[str, str]:
        """Return the stored column names and types, which may differ from the declared schema."""
        path = self._existing_parts()[0].path
        if self._is_finished(path):
            return json.loads(self._files.read_text(f"{path}/{TABLE_MARKER_FILE}"))[
                "columns"
            ]
        return dict(self._spark.read.parquet(path).dtypes)

    def create(self) -> None:
        """Create an empty table, replacing any existing data."""
        self._write(EMPTY, None)

    def drop(self) -> None:
        """Drop the table if it exists, making its directories obsolete."""
        if self.exists():
            self._write(DROP, None)

    def replace(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return them as written."""
        return self._scan(self._write(FULL, rows, token), self.spec.columns)

    def carry_over(self, rows: DataFrame) -> None:
        """Overwrite the table with previously stored rows, skipping allowed-value validation."""
        Table(self._warehouse, dataclasses.replace(self.spec, allowed={})).replace(rows)

    def append(
        self, rows: DataFrame | StagedWrite, token: str | None = None
    ) -> DataFrame:
        """Append `rows` and return the rows first committed under `token`, with lineage columns."""
        return self._scan(self._write(APPEND, rows, token), self._with_lineage)

    @contextmanager
    def drafts(
        self, rows: DataFrame, partition_col: str, count: int
    ) -> Iterator[list[StagedWrite]]:
        """Stage `rows` in one pass as `count` writes, indexed from 0 by `partition_col`.

        Staged writes that have not been appended are discarded when the context exits.
        """
        with self._files.temporary_folder(self._drafts) as staging_dir:
            self._store(rows, staging_dir, partition_col)
            parts = self._parts()
            yield [
                StagedWrite(staging_dir, f"{partition_col}={i}", parts)
                for i in range(count)
            ]

    def upsert(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Like `append`, but replace existing rows by key. Keys in `rows` must be unique."""
        return self._scan(self._write(UPSERT, rows, token), self._with_lineage)

    def obsolete_folders(self) -> list[str]:
        """List the directories superseded by a later overwrite or drop.

        They are safe to delete once all jobs that were using the table at that time have finished.
        """
        parts = self._parts()
        superseding_indices = [
            index
            for index, part in enumerate(parts)
            if part.kind in SUPERSEDING_KINDS and self._is_finished(part.path)
        ]
        return [part.path for part in parts[: max(superseding_indices, default=0)]]

    def _parts(self) -> list[_Part]:
        names = self._files.children(self._folder)
        return [_Part(name.split("-")[1], f"{self._folder}/{name}") for name in names]

    def _parts_for(self, rows: DataFrame | StagedWrite | None) -> list[_Part]:
        if isinstance(rows, StagedWrite) and not self._files.exists(
            f"{rows.folder}/{OUTDATED}"
        ):
            return rows.parts
        return self._parts()

    def _is_finished(self, path: str) -> bool:
        """Check for a commit marker. Commits are final, so cache them for long-running streams."""
        committed_paths = self._warehouse._finished_folders
        if path not in committed_paths and self._files.exists(
            f"{path}/{TABLE_MARKER_FILE}"
        ):
            committed_paths.add(path)
        return path in committed_paths

    def _live_parts(self, parts: Sequence[_Part] | None = None) -> list[_Part]:
        """Return the parts that make up the current snapshot, oldest first."""
        live_parts: list[_Part] = []
        for part in reversed(self._parts() if parts is None else parts):
            if not self._is_finished(part.path):
                continue
            if part.kind != DROP:
                live_parts.insert(0, part)
            if part.kind in SUPERSEDING_KINDS:
                return live_parts
        if self._files.has_content(f"{self._folder}.parquet"):
            return [_Part(FULL, f"{self._folder}.parquet"), *live_parts]
        base = self._warehouse.base
        return (
            [*base.table(self.spec)._live_parts(), *live_parts] if base else live_parts
        )

    def _existing_parts(self) -> list[_Part]:
        parts = self._live_parts()
        if not parts:
            raise MissingTableError(
                f"No table {self.spec.name} in {self._warehouse.root}"
            )
        return parts

    def _scan(self, paths: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not paths:
            return self._conform(self._spark.range(1).limit(0)).selectExpr(*columns)
        return self._spark.read.schema(to_ddl(columns)).parquet(*paths)

    def _conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select `extra_cols` and cast to the table schema, filling missing columns with null."""
        input_cols = set(rows.columns)
        return rows.selectExpr(
            *extra_cols,
            *(
                f"cast({name if name in input_cols else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self._with_lineage.items()
            ),
        )

    def _rivals(self, kind: str, parts: Sequence[_Part]) -> set[str]:
        """Return the committed paths that would conflict with a concurrent write of `kind`."""
        conflicting_paths = (
            part.path for part in parts if {kind, part.kind} != {APPEND}
        )
        return set(filter(self._is_finished, conflicting_paths))

    def _write(
        self, kind: str, rows: DataFrame | StagedWrite | None, token: str | None = None
    ) -> list[str]:
        """Commit a write and return its path in a list, or [] if there was nothing to add."""
        parts, token = self._parts_for(rows), token or uuid.uuid4().hex
        attempt_paths = [part.path for part in parts if part.path.endswith(f"-{token}")]
        if committed_paths := list(filter(self._is_finished, attempt_paths)):
            return committed_paths
        prior_commits = self._rivals(kind, parts)
        version = (
            int(parts[-1].path.rpartition("/")[2].split("-")[0]) + 1 if parts else 1
        )
        path = f"{self._folder}/{version:08d}-{kind}-{token}"
        with self._files.draft_folder(path, TABLE_MARKER_FILE):
            if kind != APPEND:
                for name in self._files.children(self._drafts):
                    self._files.make_folder(f"{self._drafts}/{name}/{OUTDATED}")
            write_data = self._move if isinstance(rows, StagedWrite) else self._store
            count = 0 if rows is None else write_data(rows, path)
            parts = self._parts_for(rows)
            if not count and kind in (APPEND, UPSERT) and self._live_parts(parts):
                return []
            if self._rivals(kind, parts) - prior_commits:
                raise ConcurrentWriteError(
                    f"{self.spec.name} changed while {path} was written"
                )
            metadata = {
                "description": self.spec.description,
                "columns": dict(self.spec.columns),
            }
            self._files.publish_text(
                f"{path}/{TABLE_MARKER_FILE}", json.dumps(metadata, indent=2)
            )
        parts.append(_Part(kind, path))
        return [path]

    def _move(self, staged_write: StagedWrite, path: str) -> int:
        source_dir = f"{staged_write.folder}/{staged_write.name}"
        names = self._files.children(source_dir)
        for name in names:
            self._files.rename(f"{source_dir}/{name}", f"{path}/{name}")
        return len(names)

    def _store(self, rows: DataFrame, path: str, *partition_cols: str) -> int:
        observation = Observation()
        violations_sql = f"count_if({self.spec.has_stray_value}) AS strays"
        conformed_df = self._conform(rows, *partition_cols)
        observed_df = conformed_df.observe(
            observation, expr("count(*) AS rows"), expr(violations_sql)
        )
        observed_df.write.parquet(
            path, mode="append", partitionBy=[*partition_cols, *self.spec.partition_by]
        )
        if observation.get["strays"]:
            raise ConstraintError(
                f"{self.spec.name} allows only {dict(self.spec.allowed)}"
            )
        return observation.get["rows"]
