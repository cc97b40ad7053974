"""Tests for reading, listing and auditing landing files. Inputs are synthetic, and some are deliberately malformed."""

import random
from collections import Counter
from io import BytesIO

import pytest

from tallyhouse.jobs.bronze import append_new_files, bronze_table
from tallyhouse.operators.file_audit import audit_files
from tallyhouse.sources import csv_text, landing, listing
from tallyhouse.sources.landing import ORDERS, list_files
from tests.support import (
    at,
    get_parquet_file_stats,
    write_landing_file,
    make_raw_df,
    stop,
    values,
)

WIDTH = len(ORDERS.columns)


def pad_fields(*fields) -> tuple:
    return (*(field or None for field in fields), *[None] * WIDTH)[:WIDTH]


def generate_random_csv(rng: random.Random) -> tuple[str, list[list[str]]]:
    """Return well-formed CSV text with randomized formatting, and the records it contains."""
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "NULL", "é", "#", "\t", "😀"]
    headers = ["a,b", "\ufeffRow Id", '"a","b"', ",,"]
    if rng.random() < 0.4:
        tokens += ["\r", "\rx", "\x00"]
        headers += ["", "\ufeff", " ", '"never closed']
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    text, records = rng.choice(headers), []
    for _ in range(rng.randint(0, 8)):
        width = rng.choice([1, 2, WIDTH - 1, WIDTH, WIDTH, WIDTH + 1])
        record = [
            "".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(width)
        ]
        encoded_fields = []
        for field in record:
            must_quote = (
                "," in field
                or "\n" in field
                or field[:1] == '"'
                or field[-1:] == "\r"
                or record == [""]
            )
            encoded_fields.append(
                '"' + field.replace('"', '""') + '"'
                if must_quote or rng.random() < 0.2
                else field
            )
        text += rng.choice(line_endings) * rng.randint(1, 2) + ",".join(encoded_fields)
        records.append(record)
    return text + rng.choice(["", *line_endings]), records


@pytest.mark.parametrize("multi_line", [True, False])
def test_well_formed_csv_round_trips_with_exact_audit_counts(
    spark, warehouse, tmp_path, multi_line
):
    rng = random.Random(3)
    files = {
        f"f {i}+{rng.choice('éé %')}.csv": generate_random_csv(rng) for i in range(400)
    }
    for name, (text, _) in files.items():
        write_landing_file(tmp_path, "orders", name, text)
    expected = Counter(
        (*pad_fields(*record), name)
        for name, (_, records) in files.items()
        for record in records
    )
    for _ in range(2):
        bronze_df = append_new_files(warehouse, str(tmp_path), ORDERS, multi_line)
        assert Counter(values(bronze_df.drop("loaded_at"))) == expected

    rows = [
        {
            "file_name": name,
            "feed": "orders",
            "landed_at": at("2024-01-01"),
            "file_text": text,
        }
        for name, (text, _) in files.items()
    ]
    audit_df = audit_files(make_raw_df(spark, "landed_files", rows))
    widths_by_file = {
        name: [len(record) for record in records]
        for name, (_, records) in files.items()
    }
    assert set(
        values(audit_df, "file_name", "record_count", "short_records", "long_records")
    ) == {
        (
            name,
            len(widths),
            sum(width < WIDTH for width in widths),
            sum(width > WIDTH for width in widths),
        )
        for name, widths in widths_by_file.items()
    }


@pytest.mark.parametrize("multi_line", [True, False])
def test_loads_ragged_records_and_repeated_headers(warehouse, tmp_path, multi_line):
    write_landing_file(
        tmp_path,
        "orders",
        "a.csv",
        'id,order\r\n1,"x,y"\r\n\r\nid,order\r\n,,\r\n' + "v," * 25 + "\r\n",
    )
    df = append_new_files(warehouse, str(tmp_path), ORDERS, multi_line).drop(
        "file_name", "loaded_at"
    )
    assert values(df) == [
        pad_fields("1", "x,y"),
        pad_fields("id", "order"),
        pad_fields(),
        pad_fields(*"v" * WIDTH),
    ]


@pytest.mark.parametrize(
    "broken", ['"never closed,2\n3,4\n', '"closed" early,2\n"a"b"c\n']
)
def test_malformed_quoting_does_not_fail_load(warehouse, tmp_path, broken):
    write_landing_file(tmp_path, "orders", "broken.csv", "header\nbefore\n" + broken)
    write_landing_file(tmp_path, "orders", "sound.csv", "header\nsound\n")
    assert {"before", "sound"} <= set(
        values(append_new_files(warehouse, str(tmp_path), ORDERS), "row_id")
    )


def test_files_unsupported_by_spark_reader_load_completely(warehouse, tmp_path):
    names = [
        "_u.csv",
        ".d.csv",
        "x._COPYING_",
        "plain.csv.gz",
        "_old/_spark_metadata",
        "again/plain.csv.gz",
    ]
    files = dict.fromkeys(names, ("h\n1,a\n", [["1", "a"]])) | {
        "no header.csv": ("\n1,a\n2,b\n", [["1", "a"], ["2", "b"]]),
        "only a mark.csv": ("\ufeff\n1,a\n", [["1", "a"]]),
        "returns.csv": ('h\n1,"a\r"\n1,"a\r",,\r\n1,a\r,\n1,a\r', [["1", "a\r"]] * 4),
        "wide.csv": ("h\n" + "v," * 300_000 + "\n2,b", [["v"] * WIDTH, ["2", "b"]]),
        "long.csv": ('h\n"' + "line\n" * 600_000 + '",a', [["line\n" * 600_000, "a"]]),
    }
    for name, (text, _) in files.items():
        write_landing_file(tmp_path, "orders", name, text)
    assert Counter(
        values(append_new_files(warehouse, str(tmp_path), ORDERS).drop("loaded_at"))
    ) == Counter(
        (*pad_fields(*record), name.split("/")[-1])
        for name, (_, records) in files.items()
        for record in records
    )


def test_regular_files_use_spark_reader(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_parse_in_tasks", stop)
    multi_chunk_csv = (
        'h\n2,5" disk\n,,\n' + (",".join(["value"] * WIDTH) + "\n") * 30_000
    )
    for i, text in enumerate(
        ["h", '\ufeff"h",i\r\n1,"a\r\n""b"""\r\n\r\n', multi_chunk_csv]
    ):
        write_landing_file(tmp_path, "orders", f"Orders (copy {i}).CSV", text)
    assert append_new_files(warehouse, str(tmp_path), ORDERS).count() == 30_003


@pytest.mark.parametrize("step", [1, 2, 7])
def test_parsing_is_independent_of_chunk_boundaries(step):
    rng = random.Random(4)

    def make_chunked_reader(text: str) -> csv_text.Read:
        stream = BytesIO(text.encode())
        return lambda _: stream.read(step)

    for text, records in (generate_random_csv(rng) for _ in range(200)):
        assert list(
            map(tuple, csv_text.parse_records(make_chunked_reader(text), WIDTH))
        ) == [pad_fields(*record) for record in records]
        assert csv_text.is_regular(
            make_chunked_reader(text), True
        ) == csv_text.is_regular(BytesIO(text.encode()).read, True)


def test_unreadable_file_is_skipped_and_retried_on_next_load(
    warehouse, tmp_path, caplog
):
    write_landing_file(tmp_path, "orders", "sound.csv", "h\n1")
    # Reading /proc/self/mem at offset 0 raises an I/O error for any user, including root.
    (tmp_path / "orders" / "late.csv").symlink_to("/proc/self/mem")
    assert values(append_new_files(warehouse, str(tmp_path), ORDERS), "row_id") == ["1"]
    assert "1 files could not be read" in caplog.text
    (tmp_path / "orders" / "late.csv").unlink()
    write_landing_file(tmp_path, "orders", "late.csv", "h\n2")
    assert sorted(
        values(append_new_files(warehouse, str(tmp_path), ORDERS), "row_id")
    ) == ["1", "2"]


def test_backlog_is_loaded_in_bounded_batches(warehouse, tmp_path):
    for i in range(12):
        write_landing_file(tmp_path, "orders", f"{i}.csv", f"h\n{i}")
    table = bronze_table(warehouse, ORDERS)
    table.load_new_files(
        str(tmp_path),
        ORDERS,
        lambda df: df.selectExpr("*", "now() loaded_at"),
        files_per_load=4,
    )
    assert sorted(values(table.read(), "int(row_id)")) == list(range(12))
    assert (
        len(
            {
                path.parent
                for path in get_parquet_file_stats(table.path)
                if path.parent.name != "_ledger"
            }
        )
        == 3
    )


def test_list_files_returns_every_file_with_size_in_bytes(spark, tmp_path):
    landing_dir = tmp_path / "landing é"
    write_landing_file(landing_dir, "orders", "empty.csv", "")
    write_landing_file(landing_dir, "orders", "_hidden.csv", "\ufeff\r\n")
    write_landing_file(landing_dir, "misc/old", "memo 100%.txt", "é")
    write_landing_file(landing_dir, "", "stray.txt", "abc")
    assert set(values(list_files(spark, str(landing_dir)))) == {
        ("empty.csv", "orders", 0),
        ("_hidden.csv", "orders", 5),
        ("memo 100%.txt", "misc", 2),
        ("stray.txt", None, 3),
    }


def test_nested_directories_are_listed_in_parallel(spark, tmp_path):
    paths = {f"orders/{month}/{day}.csv" for month in range(12) for day in range(3)}
    for path in paths:
        write_landing_file(tmp_path, "", path, "")
    files_df = listing.list_tree(spark, str(tmp_path))
    assert sorted(values(files_df, "path")) == sorted(paths)
    assert len(files_df.inputFiles()) >= 2 + spark.sparkContext.defaultParallelism
