"""Tests for schema-agnostic operators, using column names with special characters."""

import pyarrow as pa
import pytest

from tallyhouse.operators import cleaning, dedup, profiling, sketches
from tests.support import values

KEY = "Account Id"
AMOUNT = "net.amount"
DAY = "from `when`"


@pytest.fixture(scope="module")
def rows(spark):
    days = ["1/1/2020", "2/1/2020", "2/1/2020", None]
    return spark.createDataFrame(
        pa.table(
            {KEY: ["a", "a", "a", " "], AMOUNT: ["9", None, "2.5", "x"], DAY: days}
        )
    )


def test_deduplicate_keeps_latest_row_and_prefers_non_null_on_ties(rows):
    assert values(
        dedup.deduplicate(cleaning.drop_blank_keys(rows, KEY), [KEY], [DAY])
    ) == [("a", "2.5", "2/1/2020", 3)]


def test_profiles(rows):
    assert values(profiling.null_profile(rows, [KEY, AMOUNT])) == [
        (KEY, 4, 0),
        (AMOUNT, 4, 1),
    ]
    assert values(profiling.duplicate_keys(rows, [KEY, DAY])) == [("a", "2/1/2020", 2)]
    assert (AMOUNT, "x", 1) in values(profiling.distinct_values(rows, [AMOUNT, DAY]))
    assert set(values(profiling.unparseable_numbers(rows, AMOUNT))) == {
        (None, 1),
        ("x", 1),
    }
    assert ("2/1/2020", 8, 2, True) in values(profiling.profile_date_values(rows, DAY))
    assert values(profiling.numeric_ranges(rows, [AMOUNT])) == [(3, 9, 6.0)]
    assert values(sketches.column_cardinality(rows, [KEY])) == [(KEY, 4, 1, 1, 2)]
