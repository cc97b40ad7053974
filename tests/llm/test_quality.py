"""Test quality metrics against a pure-Python reference, and adaptive thresholds per language and source."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.quality import MEASURES, drop_low_quality, evaluate_quality
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_df,
    split_words,
)
from tests.support import sample_data_dir, values


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "😀",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(150)
    ]
    phrase = generate_text("half", 15)
    boundary_texts = [
        generate_text(49, 49),
        generate_text(50, 50),
        f"{phrase} {generate_text(1, 30)} {phrase}",
        f"{phrase} {generate_text(1, 29)} {phrase}",
    ]
    rows = (
        make_documents([*random_texts, *boundary_texts, "la " * 5000], 1000)
        + make_edge_case_documents()
        + read_sample_rows()
    )
    quality_df = evaluate_quality(make_df(spark, rows))
    expected = Counter(
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in rows
    )
    assert Counter(values(quality_df, "doc_id", *MEASURES, "base_failed")) == expected
    assert quality_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_thresholds_adapt_to_language_and_source(spark):
    def make_code_text(seed) -> str:
        return generate_text(seed, 80).replace(" ", " $", 40)

    long_word_rows = [
        make_document(n, generate_text(n, 80, (5, 8)), "de") for n in range(120)
    ]
    typical_rows = [make_document(200 + n, generate_text(n, 80)) for n in range(700)]
    code_rows = [
        make_document(1000 + n, make_code_text(n), source="code") for n in range(120)
    ]
    outlier_rows = [
        make_document(-1, make_code_text("stray")),
        make_document(-2, generate_text("stray", 80, (5, 8))),
        make_document(-3, generate_text("stray", 80), "de"),
        make_document(
            -4, make_code_text("stray"), source="too small for thresholds of its own"
        ),
        make_document(-5, make_code_text("stray"), None, None),
        make_document(
            -6, generate_text("stray", 80, (5, 8)), "de", "too small as well"
        ),
    ]
    quality_df = evaluate_quality(
        make_df(spark, long_word_rows + typical_rows + code_rows + outlier_rows)
    )
    assert dict(values(quality_df.filter("NOT kept"), "doc_id", "failed_signals")) == {
        -1: ["symbols"],
        -2: ["word_length"],
        -3: ["word_length"],
        -4: ["symbols"],
        -5: ["symbols"],
    }


def test_threshold_margin_scales_with_source_spread(spark):
    def make_capitalised_text(seed, count: int) -> str:
        return " ".join(
            word.title() if i < count else word
            for i, word in enumerate(generate_text(seed, 80).split())
        )

    low_variance_rows = [
        make_document(n, make_capitalised_text(n, 19 + n % 3), source="even")
        for n in range(120)
    ]
    high_variance_rows = [
        make_document(200 + n, make_capitalised_text(n, 5 + n % 31), source="varied")
        for n in range(120)
    ]
    outlier_text = make_capitalised_text("stray", 50)
    outlier_rows = [
        make_document(-1, outlier_text, source="even"),
        make_document(-2, outlier_text, source="varied"),
    ]
    quality_df = evaluate_quality(
        make_df(spark, low_variance_rows + high_variance_rows + outlier_rows)
    )
    assert dict(values(quality_df.filter("NOT kept"), "doc_id", "failed_signals")) == {
        -1: ["capitals"]
    }


def test_verdicts_agree_with_held_out_labels(spark):
    predictions = dict(
        values(
            quality_verdicts(spark, sample_data_dir("sf0.01")).filter(
                "NOT base_failed"
            ),
            "doc_id",
            "kept",
        )
    )
    labelled_rows = [
        row
        for row in read_sample_rows("labels", "sf0.01")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] for row in labelled_rows if row["quality"]])
        > 0.98
    )
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labelled_rows])
        > 0.95
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    documents_df = make_df(
        spark,
        [
            *make_edge_case_documents(),
            make_document(1, generate_text("loud", 80).upper()),
        ],
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(values(filtered_df, "doc_id")) == Counter(
        [-6, -7, -9, None, -10, -10, -11, -11, 2**62]
    )
    assert filtered_df.exceptAll(documents_df).isEmpty()


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(spark):
    numbers_df = spark.range(1, 2001).selectExpr(
        "0 AS whole", "id % 7 AS part", "id / 100 AS value"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(numbers_df, ["whole", "part"], "value"), ["whole"]
    )
    assert set(values(merged_df)) == set(
        values(quantile_sketch.sketch(numbers_df, ["whole"], "value"))
    )
    actual = values(
        quantile_sketch.quantiles(merged_df, ["whole"], low=0.1, high=0.75),
        "weight",
        "low",
        "high",
    )
    assert actual == [pytest.approx((2000, 2, 15), rel=quantile_sketch.RELATIVE_ERROR)]
