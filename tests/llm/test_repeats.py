"""Test paragraph and passage deduplication against a brute-force comparison of all paragraph pairs and word windows."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from tallyhouse.llm.banding import Banding, cluster_candidates
from tallyhouse.llm.prefix_filter import split_by_rarity
from tallyhouse.llm.queries import repeated_passage_cuts
from tallyhouse.llm.repeats import (
    DedupSettings,
    remove_duplicate_spans,
    with_deduplicated_text,
)
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    read_sample_rows,
    reference_components,
    make_df,
)
from tests.support import sample_data_dir, values

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_similar_pairs(sets: dict[int, set]) -> list[tuple[int, int]]:
    return [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8
    ]


def make_boilerplate_sets(count: int) -> dict[int, set]:
    """Build shingle sets that each combine one of three boilerplates (two of them similar) with a suffix.

    Suffix lengths vary so that pairs fall on both sides of the similarity threshold. Some sets share a suffix.
    """
    rng, sets = random.Random(8), {}
    for n in range(1, count + 1):
        if n % 10:
            boilerplate, min_suffix_size = rng.choice(
                [(range(40), 4), (range(2, 42), 3), (range(100, 140), 6)]
            )
            sets[n] = {
                *boilerplate,
                *range(1000 * n, 1000 * n + rng.randint(min_suffix_size, 16)),
            }
        else:
            sets[n] = sets[n - 1] | set(range(1000 * n, 1000 * n + rng.randint(9, 15)))
    return sets


def make_shingles_df(spark, sets: dict[int, set]):
    return spark.createDataFrame(
        zip(sets, map(list, sets.values())), "digest long, shingles array<long>"
    )


def cluster_in_one_bucket(
    spark, sets: dict[int, set], tile_sets: int
) -> dict[int, int]:
    shingles_df = make_shingles_df(spark, sets)
    bucket_df = shingles_df.selectExpr("digest", "0L AS bucket", f"{len(sets)} AS size")
    return reference_components(
        sets, values(cluster_candidates(bucket_df, shingles_df, 0.8, tile_sets))
    )


def reference_remove_repeats(texts: list[str]) -> list[str]:
    """Remove duplicate spans by brute force, keeping first occurrences. ``texts`` must be in document order."""
    matches_by_doc = [list(WORD.finditer(text)) for text in texts]
    paragraphs = []
    first_occurrence = {}
    duplicates_by_doc = [set() for _ in texts]
    for doc_idx, (text, matches) in enumerate(zip(texts, matches_by_doc)):
        words = [match[0] for match in matches]
        for i in range(len(matches) - 49):
            if first_occurrence.setdefault(tuple(words[i : i + 50]), (doc_idx, i)) != (
                doc_idx,
                i,
            ):
                duplicates_by_doc[doc_idx].update(range(i, i + 50))
        for _, word_indices in groupby(
            range(len(matches)), key=lambda i: text.rfind("\n", 0, matches[i].start())
        ):
            word_indices = list(word_indices)
            shingles = {tuple(words[i : i + 5]) for i in word_indices[:-4]}
            paragraphs.append(
                (
                    doc_idx,
                    word_indices,
                    shingles or {tuple(words[i] for i in word_indices)},
                )
            )

    pairs = combinations(range(len(paragraphs)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if jaccard(paragraphs[a][2], paragraphs[b][2]) >= 0.8
    ]
    for paragraph_idx, canonical_idx in reference_components(
        range(len(paragraphs)), similar_pairs
    ).items():
        if paragraph_idx != canonical_idx:
            duplicates_by_doc[paragraphs[paragraph_idx][0]].update(
                paragraphs[paragraph_idx][1]
            )

    deduplicated_texts = []
    for text, matches, duplicate_indices in zip(
        texts, matches_by_doc, duplicates_by_doc
    ):
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(matches)), key=duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        for run in reversed(runs):
            if len(run) >= 50:
                text = text[: matches[run[0]].start()] + text[matches[run[-1]].end() :]
        deduplicated_texts.append(text)
    return deduplicated_texts


def test_removes_only_exact_and_near_duplicate_spans(spark):
    paragraph = generate_text("paragraph", 90)
    passage = generate_text("passage", 50)
    short_text = generate_text("short", 49)
    cases = {
        f"{paragraph}\n😀 {passage} end\n{short_text}": f"{paragraph}\n😀 {passage} end\n{short_text}",
        f"héad\n{replace_words(paragraph, 45)}\ntail": "héad\n\ntail",
        replace_words(paragraph, 20, 45, 70, mark="other"): replace_words(
            paragraph, 20, 45, 70, mark="other"
        ),
        f"😀 {generate_text(1, 70)}. {passage} \ufeff{generate_text(2, 70)}": f"😀 {generate_text(1, 70)}.  \ufeff{generate_text(2, 70)}",
        passage.replace(" ", "\n"): "",
        short_text: short_text,
        f"{generate_text(4, 30)} {short_text}": f"{generate_text(4, 30)} {short_text}",
        f"only {short_text}": "",
        f"{generate_text(3, 60)}\nand\n{generate_text(3, 60)}": f"{generate_text(3, 60)}\nand\n",
    }
    assert values(
        remove_duplicate_spans(make_df(spark, make_documents(cases))).orderBy("doc_id"),
        "text",
    ) == list(cases.values())


def test_removes_adjacent_short_duplicates_that_reach_min_span_length(spark):
    # The texts and their edits are synthetic test data.
    first = generate_text("first", 30)
    heading = generate_text("heading", 2)
    last = generate_text("last", 18)
    rest = generate_text("rest", 48)
    near_duplicate = f"{replace_words(first, 29)}\n{heading}\n{replace_words(last, 0)}"
    unchanged_texts = [
        f"{first}\n{heading}\n{last}",
        f"{heading} {rest}",
        f"{first}\n{last}",
        f"{first}\nown\n{heading}\n{last}",
    ]
    cases = {text: text for text in unchanged_texts} | {
        f"top\n{near_duplicate}\nend": "top\n\nend",
        f"{heading}\n{rest}": "",
    }
    assert values(
        remove_duplicate_spans(make_df(spark, make_documents(cases))).orderBy("doc_id"),
        "text",
    ) == list(cases.values())


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    passage = generate_text("inner", 50)
    short_text = generate_text("too short", 49)
    phrase = generate_text("refrain", 7)
    cases = {
        f"one {passage} two {passage} three": f"one {passage} two  three",
        f"one {short_text} two {short_text} three": f"one {short_text} two {short_text} three",
        " ".join([phrase] * 20): f"{phrase} ",
    }
    assert values(
        remove_duplicate_spans(make_df(spark, make_documents(cases))).orderBy("doc_id"),
        "text",
    ) == list(cases.values())


def test_query_matches_brute_force(spark):
    texts = [
        row["text"] for row in sorted(read_sample_rows(), key=lambda row: row["doc_id"])
    ]
    result_df = repeated_passage_cuts(spark, sample_data_dir("sf0.001")).orderBy(
        "doc_id"
    )
    expected = [
        (deduped, len(text) - len(deduped))
        for text, deduped in zip(texts, reference_remove_repeats(texts))
    ]
    assert values(result_df, "text", "removed_chars") == expected
    assert any(removed_chars for _, removed_chars in expected)


def test_tiling_large_near_duplicate_group_matches_brute_force(spark):
    rng = random.Random(5)
    near_duplicates = [
        replace_words(
            generate_text("hot", 95), *rng.sample(range(40, 55), n % 3), mark=f"v{n}x"
        )
        for n in range(90)
    ]
    result_df = remove_duplicate_spans(
        make_df(spark, make_documents(near_duplicates)),
        DedupSettings(tile_sets=4, recall=0.9999),
    )
    assert values(result_df.orderBy("doc_id"), "text") == reference_remove_repeats(
        near_duplicates
    )


def test_finds_all_cross_tile_matches_within_bucket(spark):
    chain = {n: set(range(n, n + 10)) for n in range(25)}
    sets = chain | {
        100 + n: set(range(100 * (n // 2 + 1), 100 * (n // 2 + 1) + 8 + 2 * (n % 2)))
        for n in range(21)
    }
    assert cluster_in_one_bucket(spark, sets, tile_sets=3) == reference_components(
        sets, find_similar_pairs(sets)
    )


def test_outliers_are_compared_with_entire_bucket(spark):
    """Each outlier is similar to only one member of the large cluster."""
    cluster = {n: {*range(100), *range(1000 * n, 1000 * n + 10)} for n in range(1, 61)}
    sets = cluster | {
        100 + n: cluster[n] | set(range(-1000 * n, -1000 * n + 20)) for n in range(1, 6)
    }
    assert set(cluster_in_one_bucket(spark, sets, tile_sets=30).values()) == {1}


def test_clusters_with_shared_boilerplate_match_brute_force(spark):
    sets = make_boilerplate_sets(300)
    expected = reference_components(sets, find_similar_pairs(sets))
    assert cluster_in_one_bucket(spark, sets, tile_sets=6) == expected
    assert 50 < len(set(expected.values())) < 250


def test_prefix_filter_covers_every_similar_pair_via_small_tile_or_frequent_shingles(
    spark,
):
    sets = make_boilerplate_sets(600)
    shingles_df = make_shingles_df(spark, sets).selectExpr(
        "*", "size(shingles) AS total"
    )
    rows_by_digest = {
        row.digest: row
        for row in split_by_rarity(shingles_df, 0.8, rare_holders=6).collect()
    }
    for a, b in find_similar_pairs(sets):
        assert set(rows_by_digest[a].tiles) & set(rows_by_digest[b].tiles) or sets[
            a
        ] & sets[b] <= set(rows_by_digest[a].skeleton)
    assert (
        max(
            Counter(
                tile for row in rows_by_digest.values() for tile in row.tiles
            ).values()
        )
        <= 6
    )
    assert (
        len({(row.total, *row.skeleton) for row in rows_by_digest.values()})
        < len(sets) / 4
    )


def test_preserves_edge_case_columns_and_orders_null_ids_last(spark):
    rows = [*make_edge_case_documents(), make_document(None, generate_text("far", 80))]
    documents_df = make_df(spark, rows)
    result_df = with_deduplicated_text(documents_df)
    expected = [
        *((row["doc_id"], row["text"]) for row in make_edge_case_documents()),
        (None, ""),
    ]
    assert Counter(values(result_df, "doc_id", "text")) == Counter(expected)
    assert result_df.columns == documents_df.columns
    assert result_df.drop("text").exceptAll(documents_df.drop("text")).isEmpty()


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(similarity=0.8, recall=0.99, max_hashes=64)
    assert banding == Banding(bands=12, rows=5)
    shingles = np.random.default_rng(6).integers(-(2**63), 2**63, (5000, 100))
    offsets = np.arange(5001) * 90
    collisions = banding.buckets(shingles[:, :90].ravel(), offsets) == banding.buckets(
        shingles[:, 10:].ravel(), offsets
    )
    assert collisions.any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.005
    )
    with pytest.raises(ValueError, match="cannot find"):
        Banding.tuned(similarity=0.1, recall=0.99, max_hashes=8)
