"""Ingestion from the landing folder, which holds one subfolder of uploaded CSV files per feed."""

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import pyarrow as pa
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import case_when
from tallyhouse.operators.frames import project, union_by_name, aggregate_by
from tallyhouse.session import get_file_listing_defaults, default_settings
from tallyhouse.sources import csv_text
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.listing import list_tree
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    ORDER_LINE_COLUMNS,
    SUBSCRIBER_COLUMNS,
    text_schema,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A source feed: its landing subfolder, target bronze table and columns in file order."""

    folder: str
    table: str
    columns: tuple[str, ...]


ORDERS = Feed("orders", "raw_order_lines", ORDER_LINE_COLUMNS)
SUBSCRIBERS = Feed("subscribers", "raw_subscribers", SUBSCRIBER_COLUMNS)
FEEDS = {feed.folder: feed for feed in (ORDERS, SUBSCRIBERS)}

# Split a backlog into loads of about this many files to limit the paths passed to Spark's reader at once.
FILES_PER_LOAD = 100_000
_RECORDS_PER_BATCH = 10_000
# Spark's reader may treat non-matching paths as hidden files, archives, in-progress copies or glob patterns.
_PLAIN_PATH = re.compile(
    r"(?:[^\W_][\w (),.+-]*/)*[^\W_][\w (),.+-]*\.(?:csv|txt)", re.IGNORECASE
)
_CSV = {
    # The header is skipped, not validated. Short records are padded and long ones truncated; "" is an escaped quote.
    "header": True,
    "mode": "PERMISSIVE",
    "maxColumns": csv_text.MAX_REGULAR_FIELDS + 1,
    "escape": '"',
    "lineSep": "\n",
}


class IngestionTable:
    """An append-only table that ingests each landed file exactly once.

    Each load writes its rows and a ledger of their source files to a hidden staging folder. Renaming that folder
    commits both atomically, so a rerun or restart never loses or duplicates records.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return the rows of all committed loads, or an empty DataFrame before the first load."""
        paths = [self.path] if self._folder.exists() else []
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def load_new_files(
        self,
        landing: str,
        feed: Feed,
        transform: Callable[[DataFrame], DataFrame],
        multi_line: bool = True,
        files_per_load: int = FILES_PER_LOAD,
    ) -> DataFrame:
        """Transform and append records from the feed's files that are not in the ledger, and return the new rows.

        Files are identified by their path relative to the feed folder. Unreadable files are logged and retried on
        the next run. ``multi_line=False`` lets Spark split large files; files with quoted line breaks are still
        read unsplit. A missing feed subfolder is allowed, but a missing landing folder raises an error.
        """
        if not Folder(self.spark, landing).exists():
            raise FileNotFoundError(f"There is no landing folder at {landing}")
        self._folder.create()
        source = f"{landing}/{feed.folder}"
        new_load_paths = []
        last_load_id = int(
            (self._folder.last_name("load=*") or "0").removeprefix("load=")
        )
        for load_id, files in enumerate(
            self._backlog(source, last_load_id, multi_line, files_per_load),
            last_load_id + 1,
        ):
            df = transform(_read_files(files, source, feed, multi_line)).select(
                *self.schema.names
            )
            df.write.parquet(f"{self.path}/_pending", mode="overwrite")
            files.select("path").write.parquet(f"{self.path}/_pending/_ledger")
            self._folder.rename("_pending", f"load={load_id:09}")
            new_load_paths.append(f"{self.path}/load={load_id:09}")
        return self.spark.read.schema(self.schema).parquet(*new_load_paths)

    def _backlog(
        self, source: str, last_load_id: int, multi_line: bool, files_per_load: int
    ) -> list[DataFrame]:
        """Return the readable files not yet ingested, split into batches of about ``files_per_load`` or fewer."""
        if not Folder(self.spark, source).exists():
            return []
        files = list_tree(self.spark, source).select("path")
        if last_load_id:
            ledger_df = self.spark.read.schema("path string").parquet(
                f"{self.path}/load=*/_ledger/*.parquet"
            )
            files = files.join(ledger_df, "path", "left_anti")
        screened_df = materialize(_screen_files(files, source, multi_line), "new-files")
        stats = aggregate_by(
            screened_df,
            readable="count(regular)",
            failed="count(error)",
            error="min(error)",
        ).first()
        if stats.failed:
            log.warning(
                "%d files could not be read and are left for the next load: %s",
                stats.failed,
                stats.error,
            )
        num_loads = ceil(stats.readable / files_per_load)
        return [
            screened_df.filter(f"error IS NULL AND pmod(hash(path), {num_loads}) = {i}")
            for i in range(num_loads)
        ]


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """List every file under the landing folder with its feed (null for top-level files) and size in bytes."""
    return project(
        list_tree(spark, landing),
        file_name="substring_index(path, '/', -1)",
        feed="if(contains(path, '/'), substring_index(path, '/', 1), NULL)",
        size_bytes="size_bytes",
    )


def _screen_files(files: DataFrame, source: str, multi_line: bool) -> DataFrame:
    """Flag each ``path`` as ``regular`` if Spark's CSV reader can handle it, or record the ``error`` reading it."""
    spark = files.sparkSession
    uri = Folder(spark, source).arrow_uri()
    is_glob = any(char in source for char in "[]{}*?\\")

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa_fs.FileSystem.from_uri(uri)

        def screen_file(path: str) -> dict:
            try:
                with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    is_regular = csv_text.is_regular(stream.read, multi_line)
            except OSError as error:
                return {"path": path, "error": str(error)}
            return {
                "path": path,
                "regular": is_regular
                and not is_glob
                and bool(_PLAIN_PATH.fullmatch(path)),
            }

        schema = pa.schema(
            {"path": pa.string(), "regular": pa.bool_(), "error": pa.string()}
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [screen_file(path) for path in batch["path"].to_pylist()], schema
            )

    repartitioned_df = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return repartitioned_df.mapInArrow(
        screen_partition, "path string, regular boolean, error string"
    )


def _read_files(
    files: DataFrame, source: str, feed: Feed, multi_line: bool
) -> DataFrame:
    """Read one load's screened files as string columns plus ``file_name``. Empty fields become null."""
    file_rows = files.select("path", "regular").collect()
    regular_paths = [f"{source}/{path}" for path, is_regular in file_rows if is_regular]
    dfs = [read_regular_files(files.sparkSession, regular_paths, feed, multi_line)]
    if len(regular_paths) < len(file_rows):
        dfs.append(
            _parse_in_tasks(files.filter("NOT regular").select("path"), source, feed)
        )
    return union_by_name(dfs)


def read_regular_files(
    spark: SparkSession, paths: list[str], feed: Feed, multi_line: bool = True
) -> DataFrame:
    """Read files with Spark's CSV reader, stripping the CR of a CRLF line ending from each record's last field.

    With automatic line ending detection, the parser would rewrite line endings inside quotes and misread files
    that mix LF and CRLF.
    """
    with default_settings(spark, get_file_listing_defaults(spark)):
        parsed_df = (
            spark.read.schema(text_schema(feed.columns))
            .options(multiLine=multi_line, **_CSV)
            .csv(paths)
        )
    reversed_columns = feed.columns[::-1]
    last_index_sql = case_when(
        [
            (f"{name} IS NOT NULL", feed.columns.index(name))
            for name in reversed_columns
        ],
        -1,
    )
    records_df = parsed_df.selectExpr(
        "*",
        f"{last_index_sql} AS last_filled",
        f"coalesce({', '.join(reversed_columns)}) AS last_text",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    )
    strip_cr_sql = r"if(endswith(last_text, '\r'), nullif(left(last_text, length(last_text) - 1), ''), last_text)"
    is_empty_line = rf"{feed.columns[0]} <=> '\r' AND last_filled = 0"
    stripped_df = records_df.filter(f"NOT ({is_empty_line})").selectExpr(
        "*", f"{strip_cr_sql} AS last_field"
    )
    fields = [
        f"if(last_filled = {index}, last_field, {name}) AS {name}"
        for index, name in enumerate(feed.columns)
    ]
    return stripped_df.selectExpr(*fields, "file_name")


def _parse_in_tasks(files: DataFrame, source: str, feed: Feed) -> DataFrame:
    uri = Folder(files.sparkSession, source).arrow_uri()
    columns = [*feed.columns, "file_name"]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa_fs.FileSystem.from_uri(uri)
        schema = pa.schema(dict.fromkeys(columns, pa.string()))
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                records = csv_text.parse_records(stream.read, len(feed.columns))
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    file_names = [path.rpartition("/")[2]] * len(chunk)
                    yield pa.RecordBatch.from_arrays(
                        [*zip(*chunk), file_names], schema=schema
                    )

    return files.mapInArrow(parse_partition, text_schema(columns))
