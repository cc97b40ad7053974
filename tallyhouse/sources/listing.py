"""Distributed recursive file listing. Spark's file sources hold all paths on the driver and skip hidden files."""

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shipping import ship_library

ENTRIES_PER_BATCH = 10_000


def list_tree(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path`` and ``size_bytes`` of every file under the folder, without opening any file.

    The folders at each depth are distributed across tasks, which list them one at a time and emit bounded batches.
    """
    ship_library(spark)
    uri = Folder(spark, folder).arrow_uri()

    def list_folder_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = pa_fs.FileSystem.from_uri(uri)
        for batch in batches:
            entries = (
                entry
                for path in batch["path"].to_pylist()
                for entry in _list_entries(fs, root, path)
            )
            while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_arrays(list(zip(*chunk)), schema=batch.schema)

    folders_df = spark.sql("SELECT '' AS path, bigint(NULL) AS size_bytes")
    file_dfs = []
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(list_folder_contents, "path string, size_bytes long"),
            "listing",
        )
        file_dfs.append(entries_df.filter("size_bytes IS NOT NULL"))
        folders_df = entries_df.filter("size_bytes IS NULL")
        if folders_df.isEmpty():
            return union_by_name(file_dfs)
        folders_df = folders_df.repartition(spark.sparkContext.defaultParallelism)


def _list_entries(
    fs: pa_fs.FileSystem, root: str, path: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for each entry in a folder. Subfolders have a trailing slash and no size."""
    if isinstance(fs, pa_fs.LocalFileSystem):
        # Iterate over local or mounted folders lazily; PyArrow would return the whole listing at once.
        with os.scandir(f"{root}/{path}") as entries:
            yield from _to_paths_and_sizes(
                (fs.get_file_info(entry.path) for entry in entries), path
            )
    else:
        yield from _to_paths_and_sizes(
            fs.get_file_info(pa_fs.FileSelector(f"{root}/{path}")), path
        )


def _to_paths_and_sizes(
    entries: Iterator[pa_fs.FileInfo], path: str
) -> Iterator[tuple[str, int | None]]:
    for entry in entries:
        if entry.is_file:
            yield path + entry.base_name, entry.size
        elif entry.type == pa_fs.FileType.Directory:
            yield f"{path}{entry.base_name}/", None
