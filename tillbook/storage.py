"""Helpers for shared storage paths and for materializing intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_intermediate_stages: ContextVar[list | None] = ContextVar(
    "short_lived_stages", default=None
)
_materialized_stages: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def join_path(base: str, *parts: str) -> str:
    """Append path segments to a local path or a Hadoop file system URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters in a path. Spark treats write paths as literals but read paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves to the same location on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_input_paths(rows: DataFrame) -> DataFrame:
    """Return the `path` of every input file of a DataFrame, including empty files. The paths stay in the JVM."""
    spark = rows.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its input files.

    The estimate assumes that filters and aggregations keep every row, and that explode adds none.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@cache
def _create_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tillbook-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return join_path(
        get_shared_folder(spark), "tillbook", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    path = _generate_unique_path(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet staging table in the shared folder and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it is columnar and has
    accurate size statistics for join planning. It is deleted by `release`, or when the application exits.
    """
    spark = rows.sparkSession
    path = _generate_unique_path(spark, "stage")
    rows.write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    tracked_stages = _intermediate_stages.get()
    if tracked_stages is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        tracked_stages.append((file_system, hadoop_path))
    stage = spark.read.schema(rows.schema).parquet(literal_path(path))
    _materialized_stages[stage] = (file_system, hadoop_path)
    return stage


def release(*stages: DataFrame) -> None:
    """Delete staging tables returned by `materialize`. They must not be read afterwards."""
    for stage in stages:
        file_system, hadoop_path = _materialized_stages.pop(stage)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def materialize_next_stage(
    stage: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the next stage of an iterative computation and release the previous one."""
    next_stage = materialize(transform(stage))
    release(stage)
    return next_stage


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so streaming jobs do not accumulate them."""
    tracked_stages: list = []
    token = _intermediate_stages.set(tracked_stages)
    try:
        yield
    finally:
        _intermediate_stages.reset(token)
        for file_system, stage_path in tracked_stages:
            file_system.delete(stage_path, True)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by `build` and delete the intermediate stages it created."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(materialize, build())
