"""The `warc` data source: `spark.read.format("warc")` and `df.write.format("warc")`.

The reader assigns whole files to partitions and supports filter pushdown on header columns. A
record's headers are parsed first, and its payload is decoded only if they match. Options:

- `takeFilters` (false): enables filter pushdown. Spark 4.1 reuses the filters last pushed to a
  Python source for every query on the same DataFrame, so this is safe only if they never change.
  `read_archives` guarantees that.
- `payloads` (true): false returns headers only.
- `partitionBytes` (32 MB): small files are packed into partitions of this size.
- `skipDamaged` (false): true returns a file's records up to the first corrupt one, without failing.

The writer expects `headers` (map) and `block` (binary) columns. Tasks write hidden staging files
that are renamed only on job commit, so failed or retried tasks cannot duplicate records. Options:

- `compressionLevel` (1): `none` writes uncompressed records.
- `fileBytes` (1 GB): a task rolls over to a new file once it reaches this size.

Paths can be local or any URI that PyArrow supports, such as hdfs://, s3:// or gs://.
"""

import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api

from marketflow.llm.warc_format import (
    DamagedArchiveError,
    WarcRecord,
    encode_record,
    records,
    parse_http_message,
)

HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
COLUMNS = {
    "file": ("string", pa.string()),
    "offset": ("long", pa.int64()),
    **dict.fromkeys(HEADER_COLUMNS, ("string", pa.string())),
    "content_length": ("long", pa.int64()),
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_status": ("int", pa.int32()),
    "http_headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "payload": ("binary", pa.binary()),
}

_FILTERABLE_COLUMNS = {
    (name,) for name in ("file", "offset", *HEADER_COLUMNS, "content_length")
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20


class WarcDataSource(api.DataSource):
    """Spark data source for WARC archives, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, (sql_type, _) in COLUMNS.items()
        )

    def reader(self, schema) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            take_filters=self.options.get("takeFilters", "false").lower() == "true",
            with_payloads=self.options.get("payloads", "true").lower() == "true",
            partition_bytes=int(self.options.get("partitionBytes", 32 << 20)),
            skip_damaged=self.options.get("skipDamaged", "false").lower() == "true",
        )

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only added to a folder; use the mode 'append'"
            )
        level = self.options.get("compressionLevel", "1")
        return WarcWriter(
            self.options["path"],
            level=None if level == "none" else int(level),
            file_bytes=int(self.options.get("fileBytes", 1 << 30)),
        )


@dataclass
class Archives(api.InputPartition):
    """Input partition listing the paths and sizes of the files that one task reads."""

    files: list[tuple[str, int]]


@dataclass
class WarcReader(api.DataSourceReader):
    """Reads one archive, or all `.warc` and `.warc.gz` files under a folder."""

    path: str
    take_filters: bool = False
    with_payloads: bool = True
    partition_bytes: int = 32 << 20
    skip_damaged: bool = False
    filters: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = (
            tuple(filter(_is_header_filter, filters)) if self.take_filters else ()
        )
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[Archives]:
        filesystem, path = _file_system(self.path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: file.path):
            if groups[-1] and group_bytes + file.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((file.path, file.size))
            group_bytes += file.size
        return [Archives(group) for group in groups]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {name: arrow_type for name, (_, arrow_type) in COLUMNS.items()}
        )
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(self._rows(*file) for file in partition.files):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, size: int) -> Iterator[dict]:
        filesystem, _ = _file_system(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
            try:
                for record in records(file, size):
                    row = _build_header_row(path, record)
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _read_http_content(record)
                            if self.with_payloads
                            else row
                        )
            except DamagedArchiveError as error:
                if not self.skip_damaged:
                    raise DamagedArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """Final names of the files staged by a successful task."""

    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writes new WARC files to a folder in append mode."""

    path: str
    level: int | None
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = _file_system(self.path)
        encoded_records = (
            encode_record(dict(headers or ()), block or b"", self.level)
            for batch in iterator
            for headers, block in zip(
                batch["headers"].to_pylist(), batch["block"].to_pylist()
            )
        )
        names = []
        for first_record in encoded_records:
            filesystem.create_dir(folder)
            names.append(
                f"{uuid.uuid4().hex}.warc{'' if self.level is None else '.gz'}"
            )
            staging_path = _staging_path(folder, names[-1])
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], encoded_records):
                    bytes_written += file.write(record)
                    if bytes_written >= self.file_bytes:
                        break
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = _file_system(self.path)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(_staging_path(folder, name), f"{folder}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = _file_system(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            if filesystem.get_file_info(_staging_path(folder, name)).is_file:
                filesystem.delete_file(_staging_path(folder, name))


def _staging_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.open"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        local_path = path.removeprefix("file:").removeprefix("//")
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(path)


def _build_header_row(path: str, record: WarcRecord) -> dict:
    row = {column: record.headers.get(name) for column, name in HEADER_COLUMNS.items()}
    length = int(record.headers["content-length"])
    row.update(
        file=path, offset=record.offset, content_length=length, headers=record.headers
    )
    return row


def _read_http_content(record: WarcRecord) -> dict:
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"payload": record.block()}
    return dict(
        zip(
            ("http_status", "http_headers", "payload"),
            parse_http_message(record.block()),
        )
    )


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and tuple(condition.attribute) in _FILTERABLE_COLUMNS


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if type(condition) in _COMPARISONS:
        return (
            None
            if value is None
            else _COMPARISONS[type(condition)](value, condition.value)
        )
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (value is None) == isinstance(condition, api.IsNull)
