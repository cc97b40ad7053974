"""Parquet tables with crash-safe overwrites and incremental batch updates. Each table assumes a single writer."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted
from tallyhouse.session import default_settings
from tallyhouse.sources.folders import Folder

# Merge factor: the number of change runs that are compacted into one larger run.
_RUNS_PER_MERGE = 8
# Each task keeps one writer open per partition, and sorts its remaining rows only once it reaches this limit.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with default_settings(
        df.sparkSession, _PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        writer.parquet(path, partitionBy=list(partition_by) or None)


@dataclass(frozen=True)
class Commit:
    """Table metadata: the version, the active slot, its base size and the number of change batches written since."""

    version: int = 0
    slot: int = 1
    base_bytes: int = 0
    batches: int = 0


class AtomicOverwriteTable:
    """A table whose previous version stays readable until an overwrite is committed.

    Plain Parquet has no atomic overwrite, so the table alternates between two directories, ``slot=0`` and ``slot=1``.
    New data overwrites the inactive slot and becomes visible once a small commit file is published there. In-flight
    readers can finish on the previous version. The next overwrite removes it, along with any failed write's files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def commit(self) -> Commit:
        """Return the latest commit, or version 0 if the table does not exist yet."""
        folders = [
            Folder(self.spark, f"{self._slot(slot)}/_commits") for slot in range(2)
        ]
        name, slot = max(
            (folder.last_name() or "", slot) for slot, folder in enumerate(folders)
        )
        return Commit(**json.loads(folders[slot].read_text(name))) if name else Commit()

    def read(self) -> DataFrame:
        """Read the current snapshot. A missing table reads as empty if its schema is known, and raises otherwise."""
        commit = self.commit()
        if not commit.version and self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._read(self._slot(commit.slot)) if commit.version else self._read()

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows."""
        prev_commit = self.commit()
        inactive_slot = 1 - prev_commit.slot
        _overwrite(df, self._slot(inactive_slot), partition_by)
        self._publish(
            Commit(
                prev_commit.version + 1,
                inactive_slot,
                Folder(self.spark, self._slot(inactive_slot)).size(),
            )
        )
        return self._read(self._slot(inactive_slot))

    def query(self) -> str:
        """Return SQL that reads the latest committed overwrite, resolved at query time."""
        commits_source = f"json.{quoted(f'{self.path}/slot=*/_commits/*')} WITH (ignoreMissingFiles = true)"
        active_slot_sql = f"SELECT max_by(slot, version) FROM {commits_source}"
        return f"SELECT * EXCEPT (slot) FROM parquet.{quoted(self.path)} WHERE slot = ({active_slot_sql})"

    def _slot(self, slot: int) -> str:
        return f"{self.path}/slot={slot}"

    def _read(self, *paths: str) -> DataFrame:
        return (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        ).parquet(*paths)

    def _publish(self, commit: Commit) -> None:
        name = f"_commits/{commit.version:012}.json"
        content = json.dumps(asdict(commit))
        Folder(self.spark, self._slot(commit.slot)).publish(name, content.encode())


class MergeOnReadTable(AtomicOverwriteTable):
    """A table with one current row per key, whose upsert cost scales with batch size rather than table size.

    Each batch is appended alongside the base data, and ``resolve`` merges the versions of each key at read time.
    Small runs of batches are compacted into larger ones, which keeps the run count logarithmic. The base is
    rewritten only once the runs exceed it in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ):
        """``resolve`` must reduce a key's versions to at most one current row, regardless of order or duplicates."""
        super().__init__(spark, path, schema)
        self.keys, self.resolve = keys, resolve

    def read(self) -> DataFrame:
        """Read the current snapshot. For small change sets, Spark broadcasts the keys and avoids shuffling the base."""
        commit = self.commit()
        if not commit.batches:
            return super().read()
        base_df = self._read(self._slot(commit.slot))
        changes_df = self._read(*self._runs(commit))
        changed_keys_df = changes_df.selectExpr(
            *(f"{key} AS _changed_{key}" for key in self.keys)
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _changed_{key}" for key in self.keys)
        )
        resolved_df = self.resolve(
            base_df.join(changed_keys_df, join_condition, "left_semi").union(changes_df)
        )
        return base_df.join(changed_keys_df, join_condition, "left_anti").union(
            resolved_df.select(*self.schema.names)
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Append a batch of row versions, compacting if needed."""
        prev_commit = self.commit()
        new_commit = replace(
            prev_commit,
            version=prev_commit.version + 1,
            batches=prev_commit.batches + 1,
        )
        merged_runs = sorted(set(self._runs(prev_commit)) - set(self._runs(new_commit)))
        df = changes_df.select(*self.schema.names)
        _overwrite(
            df.union(self._read(*merged_runs)).hint("rebalance") if merged_runs else df,
            self._runs(new_commit)[0],
        )
        self._publish(new_commit)
        if (
            merged_runs
            and Folder(self.spark, self._slot(new_commit.slot)).size()
            > 2 * new_commit.base_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Merge all changes into a new base snapshot."""
        self.replace(self.read())

    def _runs(self, commit: Commit) -> list[str]:
        """Return the paths of the change runs, newest first. Each run's batch count is a power of the merge factor."""
        run_paths = []
        end_batch = commit.batches
        run_length = 1
        while end_batch:
            if end_batch % (run_length * _RUNS_PER_MERGE):
                run_paths.append(f"{self._slot(commit.slot)}/_changes/to-{end_batch}")
                end_batch -= run_length
            else:
                run_length *= _RUNS_PER_MERGE
        return run_paths


class BatchTable:
    """An append-only table with one directory per batch. A replayed batch overwrites only its own directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        Folder(spark, path).create()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, batch_id: int | str, df: DataFrame) -> None:
        _overwrite(df.select(*self.schema.names), f"{self.path}/batch={batch_id}")
