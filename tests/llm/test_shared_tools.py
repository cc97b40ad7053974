"""Test connected components, salted joins and Arrow rebatching."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.joins import salted_join
from tallyhouse.llm.tasks import rebatch_by_text_size, rebatch_by_group
from tests.llm.corpus import reference_components
from tests.support import values


@pytest.mark.parametrize(
    "task_edges", [1_000_000, 40], ids=["within the bound", "contracted first"]
)
def test_connected_components_match_reference_on_path_star_and_random_edges(
    spark, task_edges
):
    rng = random.Random(17)
    path_nodes = rng.sample(range(-150, 0), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, n) for n in range(400, 500)),
        (7, 7),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    nodes = {node for edge in edges for node in edge}
    actual = values(
        connected_components(spark.createDataFrame(edges, "a long, b long"), task_edges)
    )
    assert sorted(node for node, _ in actual) == sorted(
        {node for a, b in edges if a != b for node in (a, b)}
    )
    expected = reference_components(nodes, edges)
    assert reference_components(nodes, actual) == expected
    assert len({component for _, component in actual}) == len(
        {expected[node] for node, _ in actual}
    )


def test_salted_join_spreads_hot_key_across_partitions_and_matches_regular_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )
    lookup_df = (
        skewed_df.filter("key < 400")
        .groupBy("key")
        .count()
        .withColumnRenamed("count", "copies")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    actual = values(joined_df, "key", "id", "copies", "spark_partition_id()")
    assert Counter(row[:3] for row in actual) == Counter(
        values(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[3] for row in actual).values()) < 10_000


def test_rebatch_by_group_does_not_split_groups_across_batches():
    keys = [[1, 1], [], [1, 2, 3], [3], [4], [4, 5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, ranges in rebatch_by_group(iter(batches), "key")
        for start, end in ranges
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4, 4], [5]]


def test_rebatch_by_text_size_preserves_texts_and_order():
    texts = ["", "aaaa", "b" * 25, "", "cc", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})], size=10)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts
