"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.files import HadoopFileSystem


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave that unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="marketflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/marketflow-{uuid.uuid4().hex}"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly materialize `frame` to Parquet files that are deleted when the application exits."""
    scratch_dir = get_scratch_dir(frame.sparkSession)
    return _materialize_to_parquet(
        frame,
        HadoopFileSystem(frame.sparkSession, scratch_dir).session_folder(scratch_dir),
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly materialize `frame` to Parquet files that are deleted when the context exits."""
    scratch_dir = get_scratch_dir(frame.sparkSession)
    with HadoopFileSystem(frame.sparkSession, scratch_dir).temporary_folder(
        scratch_dir
    ) as temp_dir:
        yield _materialize_to_parquet(frame, temp_dir)


def _materialize_to_parquet(frame: DataFrame, empty_dir: str) -> DataFrame:
    frame.write.parquet(empty_dir, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(empty_dir)
