"""Test the CLI end to end, from landing files to SQL query results."""

from tallyhouse.cli import main
from tallyhouse.plans.catalog import discover_queries
from tests.support import write_landing_file, sample_data_dir


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_run_writes_all_result_rows(spark, tmp_path):
    main(
        [
            "run",
            "null_profile",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "nulls"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 8


def test_build_output_is_readable_by_sql_and_stream_commands(
    warehouse, tmp_path, capsys
):
    write_landing_file(
        tmp_path / "landing",
        "orders",
        "a.csv",
        "header\n1,SO-1,3/4/2022" + "," * 13 + "1234.5\n",
    )
    main(
        [
            "build",
            "--landing",
            str(tmp_path / "landing"),
            "--warehouse",
            warehouse.location,
        ]
    )
    assert "fact_revenue" in capsys.readouterr().out
    main(
        [
            "sql",
            "--warehouse",
            warehouse.location,
            "SELECT 2 * annual_revenue FROM yearly_performance",
        ]
    )
    assert "2469.00" in capsys.readouterr().out
    cross_layer_sql = "SELECT concat(file_name, '=', sales_amount) FROM bronze.raw_order_lines JOIN gold.fact_revenue"
    main(
        [
            "sql",
            "--warehouse",
            warehouse.location,
            f"{cross_layer_sql} USING (order_id)",
        ]
    )
    assert "a.csv=1234.50" in capsys.readouterr().out
    main(
        [
            "stream",
            "monthly_revenue",
            "--data",
            f"{warehouse.location}/bronze",
            "--warehouse",
            warehouse.location,
        ]
    )
    assert "1234.50" in capsys.readouterr().out
