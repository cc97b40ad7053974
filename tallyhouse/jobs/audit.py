"""Read-only audit that reconciles each warehouse layer with the previous one. Discrepancies never raise."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import fingerprint
from tallyhouse.jobs.bronze import read_bronze
from tallyhouse.jobs.gold import GOLD_TABLES, FACT_DIMENSIONS, derive_gold
from tallyhouse.jobs.silver import derive_silver
from tallyhouse.operators.frames import extend, project, join_single_rows, aggregate_by
from tallyhouse.operators.profiling import union_table_reports
from tallyhouse.sources.landing import FEEDS
from tallyhouse.sources.warehouse import Warehouse


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the ten bronze, silver and gold tables, keyed by name. Missing tables are returned empty."""
    tables = {feed.table: read_bronze(warehouse, feed) for feed in FEEDS.values()}
    silver = derive_silver(tables["raw_subscribers"], tables["raw_order_lines"])
    for layer, derived in {"silver": silver, "gold": derive_gold(silver)}.items():
        tables |= {
            name: warehouse.table(layer, name, df.schema).read()
            for name, df in derived.items()
        }
    return tables


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and whether it ``passed`` the audit.

    Silver and gold tables are compared with tables recomputed from the stored upstream layer. A modified row counts
    in both ``missing_rows`` and ``surplus_rows``. ``orphan_rows`` counts fact rows with a foreign key missing from the
    stored dimension. Load timestamps and fact surrogate keys are excluded because they differ between builds.
    """
    stored = read_stored_tables(warehouse)
    expected = derive_silver(
        stored["raw_subscribers"], stored["raw_order_lines"]
    ) | derive_gold(stored)
    reports = {}
    for name, df in stored.items():
        if name in FACT_DIMENSIONS:
            diff_df = compare_rows(df, expected[name].drop(GOLD_TABLES[name].key))
            reports[name] = join_single_rows(
                diff_df,
                _count_orphan_rows(
                    df, {dim: stored[dim] for dim in FACT_DIMENSIONS[name]}
                ),
            )
        elif name in expected:
            reports[name] = compare_rows(df, expected[name])
        else:
            reports[name] = aggregate_by(df, row_count="count(*)")
    return extend(
        union_table_reports(reports),
        passed="greatest(missing_rows, surplus_rows, orphan_rows, 0) = 0",
    )


def compare_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare on the columns of ``expected`` and return the total, missing and surplus row counts of ``actual``.

    The result is a single row. The comparison is null-safe and counts duplicates. Only row hashes are shuffled.
    """
    digest = fingerprint(f"string({name})" for name in expected.columns)
    hashes_df = project(actual, digest=digest, is_actual="true").union(
        project(expected, digest=digest, is_actual="false")
    )
    return aggregate_by(
        aggregate_by(
            hashes_df,
            ["digest"],
            found="count_if(is_actual)",
            wanted="count_if(NOT is_actual)",
        ),
        row_count="coalesce(sum(found), 0)",
        missing_rows="coalesce(sum(greatest(wanted - found, 0)), 0)",
        surplus_rows="coalesce(sum(greatest(found - wanted, 0)), 0)",
    )


def _count_orphan_rows(
    fact_df: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    dims_by_join_key = {GOLD_TABLES[name].key: df for name, df in dimensions.items()}
    key_counts_df = aggregate_by(fact_df, list(dims_by_join_key), uses="count(*)")
    for key, dim_df in dims_by_join_key.items():
        key_counts_df = key_counts_df.join(
            aggregate_by(dim_df, [key], **{f"{key}_rows": "count(*)"}), key, "left"
        )
    is_orphan = " OR ".join(
        f"{key} IS NOT NULL AND {key}_rows IS NULL" for key in dims_by_join_key
    )
    return aggregate_by(
        key_counts_df.filter(is_orphan), orphan_rows="coalesce(sum(uses), 0)"
    )
