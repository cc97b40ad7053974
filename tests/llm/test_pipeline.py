"""Test the pipeline end to end and every operator on empty input. All texts and personal data are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import QUERIES, main
from tallyhouse.llm.chat import compute_round_trip_digests
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_df,
)
from tests.support import sample_data_dir, values


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "embeddings", "conversations"):
        schema = pq.read_schema(f"{sample_data_dir('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text("passage", 60)
    injected_rows = [
        make_document(101, generate_text("junk", 80).replace(" ", "### ")),
        make_document(102, generate_text(0, 80)),
        make_document(103, f"{generate_text('a', 80)} {passage}"),
        make_document(104, f"{generate_text('b', 80)}. {passage} 10.0.0.1"),
        make_document(105, passage),
    ]
    df = input_df = make_df(
        spark,
        make_documents(generate_text(n, 80) for n in range(20))
        + injected_rows
        + make_edge_case_documents(),
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = df
        df = materialize(stage(spark, df, ""), name)
        assert df.columns == input_df.columns
        dropped_ids.append(
            Counter(values(previous_df, "doc_id")) - Counter(values(df, "doc_id"))
        )
    assert dropped_ids == [
        Counter([101, -1, -2, -3, -4, -5, -8, None]),
        Counter([102, -10]),
        Counter([105]),
        Counter(),
    ]
    assert values(
        df.exceptAll(input_df), "doc_id", "text", "n_chars = length(text)"
    ) == [(104, f"{generate_text('b', 80)}.  [IP]", True)]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, "")
    assert Counter(values(pieces_df.filter("start = 0"), "doc_id")) == Counter(
        values(df, "doc_id")
    )


def test_pipeline_packs_sample_corpus_with_little_padding(spark):
    pieces_df = corpus_pipeline.run(spark, sample_data_dir("sf0.01"))
    fill_ratio_sql = "sum(length) / (2048 * count(DISTINCT sequence_id))"
    [(num_documents, fill_ratio)] = values(
        pieces_df, "count(DISTINCT doc_id)", fill_ratio_sql
    )
    assert 600 < num_documents < 900 and fill_ratio > 0.97


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_empty_input_returns_no_round_trip_digests(spark, empty_folder):
    assert (
        compute_round_trip_digests(
            queries.formatted_chats(spark, empty_folder)
        ).collect()
        == []
    )


def test_cli_writes_all_result_rows(spark, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        read_sample_rows()
    )
