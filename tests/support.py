"""Helpers for building small raw tables and comparing results. All names, IDs and values are synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.cleaning import clean_sales, clean_subscribers
from tallyhouse.sources.landing import Feed
from tallyhouse.sources.tables import SCHEMAS, SUBSCRIBER_COLUMNS, table_path
from tallyhouse.sources.warehouse import Warehouse


def sample_data_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def line(**overrides) -> dict:
    """Build a valid raw order line and apply the given overrides."""
    defaults = {
        "row_id": "1",
        "order_id": "SO-1",
        "order_date": "1/15/2022",
        "date_key": "20220115",
        "contact_name": "Ann Example",
        "country": "North Land",
        "city": "Port Town",
        "region": "North",
        "subregion": "N-1",
        "customer": "Acme",
        "customer_id": "c1",
        "industry": "Retail",
        "segment": "Small",
        "product": "Team Chat",
        "license": "L-1",
        "sales": "100",
        "quantity": "1",
        "discount": "0",
        "profit": "10",
        "loaded_at": at("2022-01-16"),
    }
    return defaults | overrides


def make_subscriber(customerid: str | None = "s1", **overrides) -> dict:
    """Build a valid raw record for an active, high-risk subscriber and apply the given overrides."""
    defaults = dict.fromkeys(SUBSCRIBER_COLUMNS, "No") | {
        "customerid": customerid,
        "gender": "Female",
        "seniorcitizen": "0",
        "tenuremonths": "6",
        "internetservice": "DSL",
        "contract": "Month-to-month",
        "paymentmethod": "Card",
        "monthlycharges": "70",
        "totalcharges": "420",
        "loaded_at": at("2023-12-01"),
    }
    return defaults | overrides


def update(
    update_id: int, changed_at: str, customerid: str | None = "s1", **overrides
) -> dict:
    return make_subscriber(
        customerid, update_id=update_id, changed_at=at(changed_at), **overrides
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_clean_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_sales(make_raw_df(spark, "raw_order_lines", rows))


def make_clean_subscribers_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_subscribers(make_raw_df(spark, "raw_subscribers", rows))


def write_data(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every raw table as Parquet and return the directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars when a single column is requested."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows (including duplicates) match in any row order. Only floats use a small tolerance."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def make_csv_text(feed: Feed, *rows: dict) -> str:
    records = [[row[name] for name in feed.columns] for row in rows]
    return "\n".join(",".join(fields) for fields in [feed.columns, *records])


def write_landing_file(
    landing_dir: Path, feed_name: str, file_name: str, text: str
) -> Path:
    """Write the text verbatim to a file in the feed's landing directory."""
    path = landing_dir / feed_name / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def get_parquet_file_stats(directory: str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of each Parquet file."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*.parquet")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def remove_last_commit(warehouse: Warehouse, job: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(warehouse.checkpoint(job)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
