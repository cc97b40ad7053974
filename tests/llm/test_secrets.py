"""Test secret patterns against reference regexes and inferred formats on held-out keys. All credentials are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import exp
from string import ascii_letters, ascii_uppercase, digits

import pytest

from tallyhouse.llm.automata import build_bigram_automaton, infer_automaton
from tallyhouse.llm.queries import secret_spans
from tallyhouse.llm.secret_scan import INFERRED, scan_secrets
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_df,
)
from tests.support import sample_data_dir, values

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text: str | None) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(seed: int, prefix: str, alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    words = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "secret",
        "AKIA",
        "AB12CD34",
        "0123456789ab",
        "x.y",
    ]
    random_texts = [
        "".join(rng.choices([*words, *"==::\"'  😀\n"], k=rng.randint(0, 40)))
        for _ in range(600)
    ]
    long_texts = [
        "f" * 200_000,
        "token" + " " * 200_000,
        " ".join(keys(1, "", "0123456789abcdef", 24, 10_000)),
    ]
    rows = make_documents(random_texts + long_texts) + make_edge_case_documents()
    actual = Counter(
        (doc_id, *(span[:3] for span in spans if span.kind != INFERRED))
        for doc_id, spans in values(scan_secrets(make_df(spark, rows)))
    )
    assert actual == Counter(
        (row["doc_id"], *reference_secret_spans(row["text"])) for row in rows
    )


def test_query_hashes_pattern_spans(spark):
    results_by_id = {
        row.doc_id: row
        for row in secret_spans(spark, sample_data_dir("sf0.01")).collect()
    }
    for row in read_sample_rows(size="sf0.01"):
        spans = [
            ":".join(map(str, span)) for span in reference_secret_spans(row["text"])
        ]
        actual = results_by_id.pop(row["doc_id"])
        assert actual.n_assign + actual.n_access + actual.n_hex == len(spans)
        assert actual.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(actual.spans.split(","))
    assert not results_by_id


def test_inferred_formats_match_held_out_keys_but_not_long_words(spark):
    assigned_keys = keys(1, "demo_live_", ascii_letters + digits, 24, 200)
    labelled_keys = keys(2, "ZZ-", ascii_uppercase + digits, 20, 200)
    held_out_keys = assigned_keys[100:] + labelled_keys[100:]
    negative_texts = [
        f"{generate_text(n, 30, (8, 12))} {generate_text(-n, 5, (8, 12)).upper()}".replace(
            "é", "y"
        )
        for n in range(100)
    ]
    texts = (
        [f"see {key}." for key in held_out_keys]
        + negative_texts
        + [f"api_key: {key}" for key in assigned_keys[:100]]
    )
    known_credentials = [
        *(("vendor", key) for key in labelled_keys[:100]),
        (None, "x"),
        ("vendor", None),
        ("vendor", "é"),
    ]

    scanned_df = scan_secrets(
        make_df(spark, make_documents(texts)),
        spark.createDataFrame(known_credentials, ["format", "credential"]),
    )
    inferred_df = scanned_df.selectExpr("doc_id", "inline(spans)").filter(
        f"kind = '{INFERRED}'"
    )
    formats = {
        texts[row.doc_id][row.start : row.end]: row.format
        for row in inferred_df.collect()
    }
    assert formats == dict.fromkeys(assigned_keys[100:], "assign") | dict.fromkeys(
        labelled_keys[100:], "vendor"
    )


def test_detects_standalone_short_keys_but_not_words_of_similar_length(spark):
    # The keys are synthetic test data.
    short_keys = keys(6, "k_", ascii_uppercase + digits, 8, 120)
    texts = [
        *(f"token={key}" for key in short_keys[:100]),
        *(f"see {key}." for key in short_keys[100:]),
    ]
    texts += [generate_text(n, 50, (3, 7)).replace("é", "y") for n in range(100)]
    spans_df = scan_secrets(make_df(spark, make_documents(texts))).selectExpr(
        "doc_id", "inline(spans)"
    )
    inferred_spans = spans_df.filter(f"kind = '{INFERRED}'").collect()
    assert sorted(
        texts[row.doc_id][row.start : row.end] for row in inferred_spans
    ) == sorted(short_keys[100:])


def test_infers_no_formats_without_examples(spark):
    assert (
        values(
            scan_secrets(
                make_df(spark, make_documents(keys(3, "", ascii_letters, 30, 3)))
            ),
            "spans",
        )
        == [[]] * 3
    )


def test_automaton_keeps_prefix_states_and_merges_random_body_into_self_loop():
    automaton = infer_automaton(keys(4, "KEY_", "0123456789abcdef", 32, 500))
    assert len(automaton.steps) == len("KEY_") + 1
    body = keys(5, "", "0123456789abcdef", 32, 1)[0]
    likelihoods = [
        automaton.log_likelihood(key)
        for key in (f"KEY_{body}", f"YEK_{body}", f"KEY_{'z' * 32}")
    ]
    assert likelihoods == sorted(likelihoods, reverse=True)


@pytest.mark.parametrize(
    "automaton",
    [infer_automaton(["abc", "ab", "Z9"]), build_bigram_automaton({"$a": 3, "a$": 3})],
)
def test_transition_probabilities_sum_to_one_per_state(automaton):
    for transitions in automaton.steps:
        assert sum(
            exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
