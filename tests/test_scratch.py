"""Tests for scratch space cleanup after a stage is materialized."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

from tallyhouse.sources.scratch import materialize, materialize_stage, temporary_results
from tests.support import values


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_stage_deletes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3), "given")
    storage_dirs = {}

    def build():
        intermediate_df = materialize_stage(
            lambda: input_df.selectExpr("2 * id AS id"), "inner-stage"
        )
        with ThreadPoolExecutor() as pool:
            unrelated_df = pool.submit(
                materialize, spark.range(1), "another-job"
            ).result()
        storage_dirs.update(
            given=get_storage_dir(input_df),
            working=get_storage_dir(intermediate_df),
            unrelated=get_storage_dir(unrelated_df),
        )
        return intermediate_df

    with temporary_results(spark):
        assert sorted(values(materialize_stage(build, "stage"), "id")) == [0, 2, 4]
        assert {name for name, path in storage_dirs.items() if path.exists()} == {
            "given",
            "unrelated",
        }
