"""Detect issues hidden by permissive CSV parsing: padded or truncated records and duplicate file uploads."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import case_when, is_in, literal
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    aggregate_by,
)
from tallyhouse.sources.landing import FEEDS
from tallyhouse.sources.scratch import materialize

_FIRST_LINE = r"\A[^\n]*+"
_QUOTED_FIELD = r'"(?<=[,\n]")(?:[^"]++|"")*+"'


def audit_files(files: DataFrame) -> DataFrame:
    """Count each feed file's total, short and long records. For duplicates, ``copy_of`` names the earliest copy.

    ``files`` has one row per file: ``file_name``, ``feed``, ``landed_at`` and ``file_text``. File contents
    are read once and reduced to counts and a digest, so they are never shuffled.
    """
    body = f"regexp_replace(file_text, r'{_FIRST_LINE}', '')"
    records = rf"array_remove(split(regexp_replace({body}, r'{_QUOTED_FIELD}', '_'), r'\r?\n'), '')"
    field_counts = extend(
        files.filter(is_in("feed", FEEDS)),
        expected=case_when(
            [
                (f"feed = {literal(name)}", len(feed.columns))
                for name, feed in FEEDS.items()
            ],
            None,
        ),
        widths=f"transform({records}, record -> octet_length(record) - octet_length(replace(record, ',')) + 1)",
    )
    file_stats = project(
        prevent_filter_pushdown(field_counts, "widths"),
        "file_name",
        "feed",
        "landed_at",
        digest="unhex(sha2(file_text, 256))",
        record_count="CAST(size(widths) AS BIGINT)",
        short_records="CAST(size(filter(widths, width -> width < expected)) AS BIGINT)",
        long_records="CAST(size(filter(widths, width -> width > expected)) AS BIGINT)",
    )
    file_stats = materialize(file_stats, "file-counts")
    digests = aggregate_by(
        file_stats,
        ["feed", "digest"],
        first="min(struct(landed_at, file_name)).file_name",
        files="count(*)",
    )
    return project(
        file_stats.join(
            materialize(digests.filter("files > 1"), "repeated-files"),
            ["feed", "digest"],
            "left",
        ),
        "file_name",
        "feed",
        "record_count",
        "short_records",
        "long_records",
        copy_of="nullif(first, file_name)",
    )
