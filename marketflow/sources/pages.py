"""Readers for the landing zone, where a poller writes the exchange's API responses.

The "parquet" and "json" layouts store one row of `PAGE_COLUMNS` per page. The "responses" layout
stores raw successful responses in files named <run_id>/<endpoint>/<page_no>.json. These files do
not record the requested `page_size`; unless it is provided, only cursors mark the end of pagination.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marketflow.schemas import to_ddl
from marketflow.session import apply_table_settings
from marketflow.sources.files import stream_files

PAGE_COLUMNS = {
    "page_id": "bigint",
    "run_id": "bigint",
    "endpoint": "string",
    "page_no": "int",
    "page_limit": "int",
    "request_cursor": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
LAYOUTS = ("parquet", "json", "responses")

_Reader = DataFrameReader | DataStreamReader
_RESPONSE_FILE_PATTERN = r"/(\d+)/(\w+)/(\d+)\.json$"


def landing_path(data_dir: str) -> str:
    """Return the default path for landed pages, alongside the warehouse tables."""
    return f"{data_dir}/api_pages.parquet"


def read_pages(
    spark: SparkSession,
    path: str,
    layout: str = "parquet",
    page_size: int | None = None,
) -> DataFrame:
    """Read all landed pages as a batch DataFrame."""
    apply_table_settings(spark)
    return _to_pages(
        _configure_reader(spark.read, layout).load(path), layout, page_size
    )


def stream_pages(
    spark: SparkSession,
    path: str,
    layout: str = "parquet",
    page_size: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream landed pages. Each micro-batch reads all new files, or about `batch_bytes` if set."""
    apply_table_settings(spark)
    reader = _configure_reader(spark.readStream, layout)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _to_pages(stream_files(spark, reader, path), layout, page_size)


def _configure_reader(reader: _Reader, layout: str) -> _Reader:
    if layout == "responses":
        options = {
            "wholetext": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.json",
        }
        return reader.format("text").options(**options)
    return reader.format(layout).schema(to_ddl(PAGE_COLUMNS))


def _to_pages(df: DataFrame, layout: str, page_size: int | None) -> DataFrame:
    if layout != "responses":
        return df
    run_id, endpoint, page_no = (
        f"regexp_extract(_metadata.file_path, r'{_RESPONSE_FILE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return df.selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        f"try_cast({run_id} AS bigint) AS run_id",
        f"{endpoint} AS endpoint",
        f"try_cast({page_no} AS int) AS page_no",
        f"{page_size or 0} AS page_limit",
        "string(NULL) AS request_cursor",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )
