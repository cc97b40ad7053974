"""Tests for merging batches into stored tables: order independence, idempotency and crash recovery."""

import re
from functools import partial
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs.merges import CurrentSales, CurrentSubscribers, split_by_arrival
from tallyhouse.operators.dedup import deduplicate, latest_versions
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.incremental import MergeOnReadTable
from tests.support import (
    SimulatedCrash,
    at,
    get_parquet_file_stats,
    line,
    make_raw_df,
    stop,
    make_subscriber,
    update,
    values,
)


def test_late_or_replayed_update_does_not_overwrite_newer_record(spark, warehouse):
    base_df = make_raw_df(
        spark, "raw_subscribers", [make_subscriber("kept"), make_subscriber("changed")]
    )
    first_batch = [
        update(1, "2024-03-01", "changed", monthlycharges=None),
        update(2, "2024-03-01", "new", monthlycharges="1"),
    ]
    late_batch = [
        update(3, "2024-02-01", "changed", monthlycharges="9"),
        update(4, "2024-03-01", "new", monthlycharges="2"),
    ]
    for batch in [first_batch, late_batch, first_batch]:
        table = CurrentSubscribers(warehouse)
        table.start_from(base_df)
        table.merge(make_raw_df(spark, "subscriber_updates", batch))

    assert sorted(
        values(
            table.read(), "customer_id", "monthly_charges", "last_update_id", "origin"
        )
    ) == [
        ("changed", None, 1, "updated"),
        ("kept", 70, None, "unchanged"),
        ("new", 2, 4, "inserted"),
    ]


def test_merging_updates_before_base_extract_raises(spark, warehouse):
    with pytest.raises(RuntimeError, match="start_from"):
        CurrentSubscribers(warehouse).merge(
            make_raw_df(spark, "subscriber_updates", [update(1, "2024-03-01")])
        )


JANUARY = [
    line(row_id="1"),
    line(row_id=None),
    line(row_id=None),
    line(row_id="2", order_date="6/1/2021"),
]
CORRECTION = [
    line(row_id=" 1", order_date="someday", sales=None, loaded_at=at("2022-02-01"))
]


@pytest.mark.parametrize(
    "batches",
    [(JANUARY, CORRECTION), (CORRECTION, JANUARY)],
    ids=["in order", "reversed"],
)
def test_correction_that_changes_month_leaves_no_stale_version(
    spark, warehouse, batches
):
    table = CurrentSales(warehouse)
    for batch in [*batches, JANUARY]:
        table.merge(make_raw_df(spark, "raw_order_lines", batch))
    actual = values(table.read(), "row_id", "order_year", "sales_amount")
    assert sorted(actual) == [("1", None, None), ("2", 2021, 100)]
    assert table.rejects.read().count() == 2


def test_merge_writes_only_incoming_rows(spark, warehouse):
    subscribers = CurrentSubscribers(warehouse)
    sales = CurrentSales(warehouse)
    subscribers.start_from(
        make_raw_df(
            spark, "raw_subscribers", [make_subscriber(f"s{i}") for i in range(5000)]
        )
    )
    sales.merge(
        make_raw_df(
            spark, "raw_order_lines", [line(row_id=str(i)) for i in range(5000)]
        )
    )
    before = get_parquet_file_stats(warehouse.location)
    subscribers.merge(
        make_raw_df(
            spark,
            "subscriber_updates",
            [update(i, "2024-03-01", f"s{i}") for i in range(20)],
        )
    )
    sales.merge(make_raw_df(spark, "raw_order_lines", CORRECTION))

    after = get_parquet_file_stats(warehouse.location)
    assert before.items() <= after.items()
    assert sum(
        pq.read_metadata(path).num_rows for path in after.keys() - before.keys()
    ) == 20 + len(CORRECTION)
    assert dict(values(subscribers.read().groupBy("origin").count())) == {
        "unchanged": 4980,
        "updated": 20,
    }


@pytest.mark.parametrize("amounts", list(permutations(["100", "200"])))
def test_load_split_across_batches_deduplicates_and_keeps_all_rejects(
    spark, warehouse, amounts
):
    table = CurrentSales(warehouse)
    for sales in amounts:
        table.merge(
            make_raw_df(spark, "raw_order_lines", [line(sales=sales), line(row_id=" ")])
        )
    assert values(table.read(), "sales_amount") == [200]
    assert table.rejects.read().count() == 2


def test_merge_on_read_prunes_unused_clean_columns(spark, warehouse, capsys):
    table = CurrentSales(warehouse)
    for batch in (JANUARY, CORRECTION):
        table.merge(make_raw_df(spark, "raw_order_lines", batch))
    table.read().select("row_id", "sales_amount").explain("formatted")
    read_schemas = "".join(re.findall("ReadSchema: .*", capsys.readouterr().out))
    assert "sales_amount" in read_schemas
    assert "customer_name" not in read_schemas


@pytest.mark.parametrize(
    "tied",
    [[], [("d", 2, "x"), ("d", 2, "y"), ("e", 4, "y"), ("e", 4, None)]],
    ids=["no tied time", "tied times"],
)
def test_latest_versions_matches_deduplicate(spark, tied):
    null_time_rows = [("a", None, "x"), ("a", None, "y"), ("b", None, "z")]
    timestamped_rows = [
        ("b", 1, "x"),
        ("c", 3, "z"),
        ("c", 5, "x"),
        (None, 1, "z"),
        (None, 3, None),
    ]
    df = spark.createDataFrame(
        null_time_rows + timestamped_rows + tied, "key string, time int, text string"
    )
    expected_df = (
        deduplicate(df, ["key"], ["time"]).drop("appearance_count").orderBy("key")
    )
    assert values(
        latest_versions(df, ["key"], "time", "text").orderBy("key")
    ) == values(expected_df)


def test_compaction_into_runs_and_base_keeps_file_count_bounded(spark, tmp_path):
    def make_batch_df(num_keys: int, batch_id: int):
        return spark.range(0, num_keys, 1, 1).selectExpr(
            "xxhash64(id) AS key", f"{batch_id} AS batch"
        )

    keep_latest = partial(deduplicate, keys=["key"], order_by=["batch"])
    table = MergeOnReadTable(
        spark, str(tmp_path), make_batch_df(0, 0).schema, ["key"], keep_latest
    )
    table.replace(make_batch_df(20_000, 0))
    for batch_id in range(1, 10):
        table.upsert(make_batch_df(10 - batch_id, batch_id))
    assert (table.commit().slot, len(table.read().inputFiles())) == (0, 3)
    assert sorted(values(table.read().filter("batch > 0"), "batch")) == list(
        range(1, 10)
    )

    file_counts = []
    for batch_id in range(10, 41):
        table.upsert(make_batch_df(20_000, batch_id))
        file_counts.append(len(get_parquet_file_stats(str(tmp_path))))
    assert values(table.read(), "count(*)", "min(batch)") == [(20_000, 40)]
    assert max(file_counts[15:]) <= max(file_counts[:15])


def test_crash_before_commit_leaves_table_unchanged(spark, warehouse, monkeypatch):
    CurrentSales(warehouse).merge(make_raw_df(spark, "raw_order_lines", JANUARY))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", stop)
        CurrentSales(warehouse).merge(make_raw_df(spark, "raw_order_lines", CORRECTION))
    assert values(CurrentSales(warehouse).read(), "sales_amount") == [100, 100]

    CurrentSales(warehouse).merge(make_raw_df(spark, "raw_order_lines", CORRECTION))
    assert sorted(values(CurrentSales(warehouse).read(), "row_id", "sales_amount")) == [
        ("1", None),
        ("2", 100),
    ]


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", b"second")
    assert folder.read_text("1.json") == "first"


def test_split_by_arrival_assigns_each_row_once_and_keeps_loads_together(spark):
    load_times = [at(f"2022-01-{day:02}T00:00:00.5") for day in range(1, 10)]
    raw_df = make_raw_df(
        spark,
        "raw_order_lines",
        [line(loaded_at=load_time) for load_time in load_times * 2],
    )
    batches = [
        values(batch_df, "unix_micros(loaded_at)")
        for batch_df in split_by_arrival(raw_df, "loaded_at", batches=3)
    ]
    assert all(batches)
    assert sum(map(len, batches)) == 18
    assert sum(len(set(batch)) for batch in batches) == 9
