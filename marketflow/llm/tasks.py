"""Run vectorized code in Spark tasks and materialize intermediate results to shared storage."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.sources.files import HadoopFileSystem
from marketflow.sources.scratch import truncate_lineage, get_scratch_dir

BATCH_BYTES = 6 << 20
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONTEXTS_WITH_LIBRARY = weakref.WeakSet()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return truncate_lineage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = get_scratch_dir(spark)
        fs = HadoopFileSystem(spark, scratch_dir)
        session_dir = fs.session_folder(scratch_dir)
        zip_path = f"{session_dir}/{session_dir.rpartition('/')[2]}.zip"
        fs.publish(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on rows of any size, releasing unused memory before and after each task.

    Each batch is held off-heap twice, by the JVM and by the Python worker, so the session's Arrow
    batch byte limit is set to BATCH_BYTES unless it is already configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from function(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `slice_bytes` of text each. Longer texts are never split."""
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(text_bytes, dtype=np.int64) // slice_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Mapping], schema_ddl: str
) -> DataFrame:
    """Apply `function` to batch slices that are small enough for vectorized processing.

    `df` must have a `text` column. `function` returns an array for each column in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)

    return map_batches(df, process_partition, schema)
