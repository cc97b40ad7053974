"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_shuffle_partition_defaults, default_settings
from tallyhouse.sources.folders import Folder

_MATERIALIZE_SETTINGS = {
    # A materialized step's shuffle files are never reread. Left to garbage collection, they accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Each Arrow batch sent to Python is copied several times, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_MAX_SIZE_LOOKUPS = 100
_recordings: dict[SparkSession, list[str]] = {}
_stage_scratch_paths: ContextVar[list[str]] = ContextVar("stored_by_stage")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing else uses, in the shared folder that ``spark.checkpoint.dir`` names.

    All paths of one application lie in one subfolder, which can be dropped once it has ended.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        base_dir = _local_scratch_dir()
    return f"{base_dir.rstrip('/')}/tallyhouse-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates lineage and gives all consumers the same snapshot. It also gives the optimizer accurate size
    statistics, so a join broadcasts the rows only if they are small, and otherwise shuffles and splits skewed keys.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    if spark in _recordings:
        _recordings[spark].append(path)
    _stage_scratch_paths.get([]).append(path)
    return _write_and_reload(rows, path)


def materialize_shuffled(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows that need a full shuffle, scaling the shuffle partition count with the input size."""
    with default_settings(
        rows.sparkSession,
        get_shuffle_partition_defaults(rows.sparkSession, _estimate_file_bytes(rows)),
    ):
        return materialize(rows, purpose)


def materialize_stage(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it materialized in this thread.

    A multi-stage job therefore needs working space only for its largest stage, not for all stages combined.
    """
    intermediate_paths: list[str] = []
    token = _stage_scratch_paths.set(intermediate_paths)
    try:
        rows = build()
    finally:
        _stage_scratch_paths.reset(token)
    materialized_df = materialize(rows, purpose)
    _delete_paths(rows.sparkSession, intermediate_paths)
    return materialized_df


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Track this session's ``materialize`` outputs and delete them on exit. Consume them inside the block."""
    if spark in _recordings:
        raise RuntimeError(
            "This session's intermediate results are being recorded already"
        )
    _recordings[spark] = []
    try:
        yield
    finally:
        _delete_paths(spark, _recordings.pop(spark))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows in scratch space for the duration of the block.

    A cache keeps its source's partitioning, however much the data has grown since. Files are compressed and
    are split into tasks based on their actual size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, path)
    finally:
        _delete_paths(rows.sparkSession, [path])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _estimate_file_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files. Each lookup costs a request, so long file lists are sampled."""
    uris = sorted(rows.inputFiles())
    step = len(uris) // _MAX_SIZE_LOOKUPS + 1
    sampled_files = [Folder(rows.sparkSession, unquote(uri)) for uri in uris[::step]]
    return step * sum(file.size() for file in sampled_files if file.exists())


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        parent, name = path.rsplit("/", 1)
        Folder(spark, parent).remove(name)


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
