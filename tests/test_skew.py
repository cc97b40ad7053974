"""Tests that skew handling for hot keys gives the same results as the standard computation."""

import random

import pyarrow as pa
import pytest

from tallyhouse.operators import customers, graph, subscriptions
from tallyhouse.operators.sequences import (
    SequenceSpec,
    heavy_keys,
    walk_in_blocks,
    walk_whole,
)
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, make_clean_lines_df, make_raw_df, values

TABLES = make_edge_case_tables()


@pytest.fixture
def small_blocks(spark):
    """Disable AQE partition coalescing so that a small table still spans multiple blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_blockwise_window_matches_single_window(spark, keys):
    rng = random.Random(5)
    columns = {
        "key": rng.choices(["hot", "hot", "hot", None, "a", "b", "c"], k=200),
        "step": [None, *rng.sample(range(1000), 199)],
        "amount": rng.choices(range(-50, 50), k=200),
        "note": rng.choices([None, "x", "y"], k=200),
    }
    df = spark.createDataFrame(pa.table(columns))
    spec = SequenceSpec(
        keys,
        ["step"],
        {"position": "1", "so_far": "amount"},
        {"before": "note"},
        {"after": "note"},
    )
    assert_same_rows(walk_in_blocks(df, spec, blocks=23), walk_whole(df, spec))


def test_detects_hot_keys_by_row_count(spark):
    hot_keys_df = heavy_keys(
        make_clean_lines_df(spark, TABLES["raw_order_lines"]),
        "customer_id",
        min_rows=100,
    )
    assert values(hot_keys_df, "customer_id") == ["1000"]


@pytest.mark.parametrize("heavy_key_rows", [1, 100])
def test_order_history_is_unchanged_by_skew_handling(
    spark, small_blocks, heavy_key_rows
):
    lines_df = make_clean_lines_df(spark, TABLES["raw_order_lines"])
    assert_same_rows(
        customers.customer_order_history(lines_df, heavy_key_rows),
        customers.customer_order_history(lines_df),
    )


@pytest.mark.parametrize("heavy_key_rows", [1, 30])
def test_subscriber_history_is_unchanged_by_skew_handling(
    spark, small_blocks, heavy_key_rows
):
    raw_df, updates_df = (
        make_raw_df(spark, name, TABLES[name])
        for name in ("raw_subscribers", "subscriber_updates")
    )
    blockwise_df = subscriptions.subscriber_history(raw_df, updates_df, heavy_key_rows)
    assert_same_rows(blockwise_df, subscriptions.subscriber_history(raw_df, updates_df))


def test_connected_components_converges_quickly_on_long_chains_and_large_stars(
    spark, monkeypatch
):
    chain = [(f"chain {i:04}", f"chain {i + 1:04}") for i in range(500)]
    star = [(f"star {i}", "star centre") for i in range(500)]
    ring = [
        ("ring 1", "ring 2"),
        ("ring 2", "ring 3"),
        ("ring 3", "ring 1"),
        ("ring 2", "ring 1"),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*chain, *star, *ring, ("alone", "alone"))), names=["a", "b"])
    )
    iterations = []
    original_contract = graph._contract
    monkeypatch.setattr(
        graph, "_contract", lambda *dfs: iterations.append(1) or original_contract(*dfs)
    )

    assignments = values(
        graph.connected_components(edges_df), "split(node, ' ')[0]", "component"
    )
    assert len(assignments) == 501 + 501 + 3
    assert (
        len(set(assignments)) == len({component for _, component in assignments}) == 3
    )
    assert len(iterations) <= 12
