"""Test the warehouse layers: exactly-once file ingestion, full table refreshes and crash recovery."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.jobs import audit, bronze, build, gold, joinable, silver
from tallyhouse.jobs.kpis import KPIS, read_kpis
from tallyhouse.jobs.publish import publish_views, view_totals
from tallyhouse.plans import kpis, layers, quality
from tallyhouse.plans.definitions import load_sql_definitions
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.landing import ORDERS, SUBSCRIBERS
from tallyhouse.sources.scratch import materialize, new_scratch_path, temporary_results
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_csv_text,
    get_parquet_file_stats,
    write_landing_file,
    line,
    make_raw_df,
    run_sql,
    sample_data_dir,
    stop,
    make_subscriber,
    values,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "orders",
        "first.csv",
        make_csv_text(ORDERS, line(), line(sales="50.5")),
    )
    write_landing_file(
        landing_dir,
        "subscribers",
        "people.csv",
        make_csv_text(SUBSCRIBERS, make_subscriber(), make_subscriber(" ")),
    )
    write_landing_file(landing_dir, "misc", "memo.txt", "not\ndata")
    return landing_dir


def test_loads_each_file_once_regardless_of_modification_time(warehouse, landing):
    bronze.load_new_files(warehouse, str(landing))
    bronze.load_new_files(warehouse, str(landing))
    backdated_file = write_landing_file(
        landing,
        "orders",
        "old copy.csv",
        (landing / "orders" / "first.csv").read_text(),
    )
    os.utime(backdated_file, (86400, 86400))
    bronze_df = bronze.load_feed(warehouse, str(landing), ORDERS)

    assert bronze_df.filter("loaded_at IS NOT NULL").count() == 4
    assert values(
        warehouse.read("reports", "raw_order_lines_row_count"), "row_count"
    ) == [4]
    assert sorted(values(bronze.summarize_loaded_files(warehouse))) == [
        ("first.csv", "orders", 2, 38),
        ("old copy.csv", "orders", 2, 38),
        ("people.csv", "subscribers", 2, 42),
    ]


def test_file_names_with_special_characters_load_once(warehouse, tmp_path):
    file_names = [
        "plain",
        "orders [1].csv",
        "{a,b}*?.csv",
        "back\\slash.csv",
        "10:00.csv",
        "a=1 #%20+é.csv",
    ]
    for file_name in file_names:
        write_landing_file(tmp_path / "landing", "orders", file_name, "header\n1\n")
    bronze_df = bronze.append_new_files(warehouse, str(tmp_path / "landing"), ORDERS)
    assert sorted(values(bronze_df, "file_name")) == sorted(file_names)


def test_missing_landing_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="landign"):
        build.build_warehouse(warehouse, str(tmp_path / "landign"))


def test_crash_before_commit_does_not_lose_or_duplicate_rows(
    warehouse, landing, monkeypatch
):
    bronze.append_new_files(warehouse, str(landing), ORDERS)
    write_landing_file(landing, "orders", "second.csv", make_csv_text(ORDERS, line()))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", stop)
        bronze.append_new_files(warehouse, str(landing), ORDERS)
    assert bronze.read_bronze(warehouse, ORDERS).count() == 2
    assert bronze.append_new_files(warehouse, str(landing), ORDERS).count() == 3


def test_rerun_completes_interrupted_build(spark, warehouse, landing, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "store_kpis", stop)
        build.build_warehouse(warehouse, str(landing))
    summary_df = build.build_warehouse(warehouse, str(landing))

    table_stats = {
        name: (row_count, total) for _, name, row_count, total in values(summary_df)
    }
    assert len(table_stats) == 18
    assert table_stats["raw_subscribers"] == table_stats["raw_order_lines"] == (2, None)
    assert table_stats["clean_sales"] == table_stats["fact_revenue"] == (2, 150.5)
    assert table_stats["clean_subscribers"] == table_stats["fact_churn"] == (1, 70)
    expected_df = kpis.monthly_revenue_trend(spark, f"{warehouse.location}/bronze")
    assert_same_rows(read_kpis(warehouse)["monthly_revenue_trend"], expected_df)


def test_full_refresh_removes_stale_rows(spark, warehouse):
    subscribers_df = make_raw_df(spark, "raw_subscribers", [make_subscriber()])
    for product in ("Old", "New"):
        silver_tables = silver.build_silver(
            warehouse,
            subscribers_df,
            make_raw_df(spark, "raw_order_lines", [line(product=product)]),
        )
        gold.build_gold(warehouse, silver_tables)

    assert values(warehouse.read("gold", "dim_product"), "product_name") == ["New"]
    assert (
        warehouse.read("silver", "clean_sales", stamped=True)
        .filter("silver_loaded_at IS NOT NULL")
        .count()
        == 1
    )
    for name in gold.GOLD_TABLES:
        assert (
            warehouse.read("gold", name, stamped=True)
            .filter("gold_loaded_at IS NOT NULL")
            .count()
            == 1
        )


def test_replace_overwrites_all_partitions(spark, warehouse):
    for numbers_df in (spark.range(4), spark.range(2, 3)):
        stored_df = warehouse.replace(
            "gold",
            "numbers",
            numbers_df.selectExpr("id % 2 AS odd", "id"),
            partition_by=["odd"],
        )
    assert values(stored_df) == [(0, 2)]


def test_incomplete_fact_table_fails_reconciliation(spark, warehouse, monkeypatch):
    subscribers_df = make_raw_df(spark, "raw_subscribers", [make_subscriber()])
    lines_df = make_raw_df(spark, "raw_order_lines", [line()])
    fact = gold.GOLD_TABLES["fact_revenue"]
    empty_fact = gold.GoldTable(
        lambda source: fact.build(source).limit(0), fact.source, fact.key
    )
    monkeypatch.setitem(gold.GOLD_TABLES, "fact_revenue", empty_fact)
    with pytest.raises(gold.ReconciliationError, match="fact_revenue"):
        gold.refresh_gold(
            warehouse, silver.build_silver(warehouse, subscribers_df, lines_df)
        )


def test_published_views_match_sql_definitions(spark, warehouse):
    data_dir = sample_data_dir("sf0.001")
    definitions = load_sql_definitions()
    layers.publish_views(spark, data_dir, warehouse.location)
    view_names = values(publish_views(warehouse), "view_name")
    assert len(view_names) == 14
    for name in set(view_names) - set(gold.FACT_DIMENSIONS):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_sql(definitions[name], data_dir)
        )
    for name in KPIS:
        assert values(spark.sql(f"SELECT * FROM {name}")) == values(
            getattr(kpis, name)(spark, data_dir)
        )


def test_views_update_only_after_successful_refresh(spark, warehouse):
    def make_raw_inputs(row_count: int) -> list:
        subscribers_df = make_raw_df(
            spark, "raw_subscribers", [make_subscriber()] * row_count
        )
        return [
            subscribers_df,
            make_raw_df(spark, "raw_order_lines", [line()] * row_count),
        ]

    build.refresh_warehouse(warehouse, *make_raw_inputs(1))
    reader_session = spark.newSession()
    publish_views(Warehouse(reader_session, warehouse.location))
    initial_totals = set(values(view_totals(reader_session)))
    assert {
        ("clean_sales", 1, 100),
        ("dim_date", 1, None),
        ("ltv_by_segment", 1, 420),
    } < initial_totals

    failing_inputs = [
        df.filter("assert_true(rand() > 1, 'disk full') IS NULL")
        for df in make_raw_inputs(9)
    ]
    with pytest.raises(PySparkException, match="disk full"):
        build.refresh_warehouse(warehouse, *failing_inputs)
    assert set(values(view_totals(reader_session))) == initial_totals

    file_counts = []
    for row_count in (2, 3, 4):
        gold.build_gold(
            warehouse,
            silver.build_silver(
                warehouse, *(df.coalesce(1) for df in make_raw_inputs(row_count))
            ),
        )
        amounts = set(values(view_totals(reader_session), "table_name", "amount_total"))
        assert amounts == {
            (name, amount and row_count * amount) for name, _, amount in initial_totals
        }
        file_counts.append(len(list(Path(warehouse.location).rglob("*"))))
    assert file_counts == sorted(file_counts, reverse=True)


def test_audit_passes_valid_warehouse_and_reports_integrity_violations(
    spark, warehouse, landing
):
    build.build_warehouse(warehouse, str(landing))
    assert values(audit.audit_warehouse(warehouse), "passed") == [True] * 10

    fact_df = warehouse.read("gold", "fact_churn")
    dim_date_df = warehouse.read("gold", "dim_date")
    warehouse.replace("gold", "fact_churn", fact_df.union(fact_df))
    warehouse.replace("gold", "dim_date", dim_date_df.replace("Weekend", None))
    Path(warehouse.path("gold", "dim_product")).rename(
        warehouse.path("gold", "mislaid")
    )
    file_stats = get_parquet_file_stats(warehouse.location)
    assert set(
        values(audit.audit_warehouse(warehouse).filter("NOT passed").drop("passed"))
    ) == {
        ("fact_churn", 2, 0, 1, 0),
        ("dim_date", 1, 1, 1, None),
        ("dim_product", 0, 1, 0, None),
        ("fact_revenue", 2, 0, 0, 2),
    }
    assert get_parquet_file_stats(warehouse.location) == file_stats
    assert ("fact_churn", 2) in values(
        quality.table_row_counts(spark, "", warehouse.location)
    )
    relationships_df = quality.check_relationships(spark, "", warehouse.location)
    assert values(
        relationships_df.filter("NOT passed"), "dimension", "orphan_rows"
    ) == [("dim_product", 2)]


def test_dimension_key_joins_preserve_fact_totals(spark, warehouse):
    subscribers = [
        make_subscriber(),
        make_subscriber(contract="Two year", loaded_at=at("2024-01-01")),
    ]
    subscribers = make_raw_df(spark, "raw_subscribers", subscribers)
    order_lines = [
        line(),
        line(subregion=None),
        line(product="TEAM CHAT", subregion="N-2"),
        line(product=None, city=None),
    ]
    build.refresh_warehouse(
        warehouse, subscribers, make_raw_df(spark, "raw_order_lines", order_lines)
    )
    joinable.build_joinable_dimensions(warehouse, subscribers)
    assert set(values(joinable.publish_joinable_star(warehouse))) == {
        ("dim_product", "Team Chat", 1, 3, 300),
        ("dim_product", None, 0, 1, 100),
        ("dim_geography", None, 1, 4, 400),
        ("dim_date", "Q1-2022", 1, 4, 400),
        ("dim_customer", "Two year", 1, 2, 140),
    }

    build.refresh_warehouse(
        warehouse,
        subscribers,
        make_raw_df(spark, "raw_order_lines", [line(product="New")] * 2),
    )
    join_sql = "SELECT product_name, sum(sales_amount) FROM fact_revenue JOIN dim_product_by_key USING (product_key)"
    assert values(spark.sql(f"{join_sql} GROUP BY ALL")) == [("New", 200)]
    warehouse.replace(
        "gold", "dim_customer_by_key", warehouse.read("gold", "dim_customer")
    )
    with pytest.raises(gold.ReconciliationError, match="dim_customer"):
        joinable.publish_joinable_star(warehouse)


def test_splits_input_into_accepted_and_quarantined_lines(spark, warehouse):
    invalid_line = line(row_id=" 2 ", city=" ", sales="1e9")
    raw_df = make_raw_df(
        spark,
        "raw_order_lines",
        [line(sales="-5"), line(sales="0"), invalid_line, invalid_line],
    )
    silver.quarantine_sales(warehouse, raw_df)
    quarantined_df = silver.quarantine_sales(warehouse, raw_df)

    assert (
        values(quarantined_df, "row_id", "reasons")
        == [("2", "missing_place,bad_sales")] * 2
    )
    assert sorted(
        values(warehouse.read("silver", "accepted_sales"), "sales_amount")
    ) == [-5, 0]
    assert_same_rows(
        warehouse.read("silver", "quarantined_sales").drop("reasons"),
        raw_df.filter("city = ' '"),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=spark.sparkContext
    )
    first_path = new_scratch_path(session, "rows")
    second_path = new_scratch_path(session, "rows")
    assert first_path != second_path
    assert first_path.startswith("hdfs://shared/") and second_path.startswith(
        "hdfs://shared/"
    )


def test_temporary_results_deletes_only_results_created_in_context(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_df = materialize(spark.range(3), "rows")
    with temporary_results(spark):
        temp_files = materialize(existing_df, "rows").inputFiles()
    assert existing_df.count() == 3
    assert not any(Folder(spark, path).exists() for path in temp_files)
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
