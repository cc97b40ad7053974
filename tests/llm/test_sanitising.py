"""Test PII detection against reference regexes and disclosive terms against reference counts. All people are fictional."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log

import regex

from tallyhouse.llm.queries import personal_data_spans
from tallyhouse.llm.sanitising import DisclosureLimits, sanitise, with_sanitised_text
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
    make_df,
)
from tests.support import sample_data_dir, values

CARD = "4111111111111111"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        *"@@...-+ ()a1é😀\n",
        "x@y.zz",
        "1.2.3.4",
        "256",
        "0255",
        "00000000000007",
        CARD,
        "4111 1111 1111-1111",
    ]
    random_texts = [
        "".join(rng.choices([*fragments, "+1 (555) 010-0199"], k=rng.randint(0, 40)))
        for _ in range(600)
    ]
    sanitised_df = sanitise(make_df(spark, make_documents(random_texts))).orderBy(
        "doc_id"
    )
    assert [
        [tuple(s) for s in spans if s.kind in PATTERNS]
        for spans in values(sanitised_df, "spans")
    ] == [reference_pii_spans(text) for text in random_texts]


def test_query_hashes_pii_spans_and_lists_them_first(spark):
    results_by_id = {
        row.doc_id: row
        for row in personal_data_spans(spark, sample_data_dir("sf0.01")).collect()
    }
    for row in read_sample_rows(size="sf0.01"):
        spans, actual = reference_pii_spans(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [actual[f"n_{kind}"] for kind in PATTERNS] == [
            serialised.count(kind) for kind in PATTERNS
        ]
        assert actual.base_sha256 == sha256(serialised.encode()).hexdigest()
        assert actual.spans.startswith(serialised)
    assert not results_by_id


def test_masks_overlapping_and_adjacent_pii(spark):
    cases = {
        "😀 ann@example.org\ufeff, +1 (555) 010-0199.": "😀 [EMAIL]\ufeff, [PHONE].",
        "root@10.0.0.1 and 10.0.0.256": "[EMAIL] and 10.0.0.256",
        f"10.0.0.7 {CARD} {CARD}": "[IP] [CARD] [CARD]",
        "+1 (555) 010-0199. 1234567": "[PHONE]. 1234567",
        "4111111111111112": "4111111111111112",
    }
    assert values(
        sanitise(make_df(spark, make_documents(cases))).orderBy("doc_id"), "text"
    ) == list(cases.values())


def test_disclosive_terms_are_generalised_or_removed(spark):
    ann_texts = [
        f"Ann@example.org the Harpist of Zyxville wrote note{'s' * n}" for n in range(3)
    ]
    duplicate_texts = ["bob@example.org the glassblower wrote"] * 4
    background_texts = [
        f"the harbour of town{'s' * n} wrote notes example org annual"
        for n in range(40)
    ]
    actual = (
        sanitise(
            make_df(
                spark, make_documents(ann_texts + duplicate_texts + background_texts)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert actual[1].text == "[EMAIL] the Har* of [REMOVED] wrote notes"
    assert [tuple(span) for span in actual[1].spans] == [
        ("email", 0, 15),
        ("generalised", 20, 27),
        ("removed", 31, 39),
    ]
    assert [row.text for row in actual[3:]] == [
        "[EMAIL] the glassblower wrote"
    ] * 4 + background_texts


def test_rare_entities_are_protected_when_cooccurrence_is_significant(spark):
    # The people and their email addresses are fictional.
    cases = {
        "ann@example.org the harpist wrote": "[EMAIL] the har* wrote",
        "the harpist wrote ann@example.org": "the har* wrote [EMAIL]",
        "bob@example.org the glassblower wrote": "[EMAIL] the [REMOVED] wrote",
    }
    background_texts = ["the harbour wrote"] * 1000
    sanitised_df = sanitise(
        make_df(spark, make_documents([*cases, *background_texts]))
    ).orderBy("doc_id")
    assert values(sanitised_df, "text") == [*cases.values(), *background_texts]


def test_sanitised_terms_match_count_based_reference(spark):
    rng = random.Random(8)
    vocabulary = [
        prefix + suffix
        for prefix in ("alp", "bet", "gam", "del", "ome", "sig")
        for suffix in "abcdefghij"
    ]
    texts = []
    for _ in range(300):
        entity_ids = rng.sample(range(12), rng.choice([0, 0, 1, 1, 2]))
        words = rng.choices(vocabulary, range(60), k=3) + [
            vocabulary[3 * n] for n in entity_ids if rng.random() < 0.8
        ]
        texts += [
            " ".join([*words, *(f"10.0.0.{n}" for n in entity_ids)])
        ] * rng.choice([1, 1, 3])

    terms = [set(regex.findall(r"[\p{L}\p{N}]+", text)) for text in texts]
    features = [
        doc_terms | {f"{term[:3]}*" for term in doc_terms} for doc_terms in terms
    ]
    entities = [
        {text[start:end] for _, start, end in reference_pii_spans(text)}
        for text in texts
    ]

    def is_disclosive(feature: str, entity: str) -> bool:
        matching_texts = [
            text
            for text, doc_features, doc_entities in zip(texts, features, entities)
            if feature in doc_features and entity in doc_entities
        ]
        prior = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        posterior = len(matching_texts) / sum(
            feature in doc_features for doc_features in features
        )
        return len(set(matching_texts)) >= 3 and log(posterior / prior) >= -0.55 * log(
            prior
        )

    def sanitise_word(word: str, doc_entities: set[str]) -> str:
        safe_forms = [
            form
            for form in (word, f"{word[:3]}*")
            if not any(is_disclosive(form, e) for e in doc_entities)
        ]
        return [*safe_forms, "[REMOVED]"][0]

    expected = [
        " ".join(
            "[IP]" if word in doc_entities else sanitise_word(word, doc_entities)
            for word in text.split()
        )
        for text, doc_entities in zip(texts, entities)
    ]
    sanitised_df = sanitise(
        make_df(spark, make_documents(texts)), DisclosureLimits(max_share=0.55)
    )
    assert values(sanitised_df.orderBy("doc_id"), "text") == expected
    assert any("*" in text for text in expected)


def test_adversarial_input_avoids_quadratic_time_and_stack_overflow(spark):
    emails = " ".join(f"user{n}@example.org" for n in range(20_000))
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "b." * 150_000,
        *(f"{emails} {word}" for word in "abc"),
    ]
    sanitised_df = sanitise(make_df(spark, make_documents(texts))).orderBy("doc_id")
    assert values(sanitised_df, "text") == [
        *texts[:2],
        "[EMAIL].",
        *("[EMAIL] " * 20_000 + word for word in "abc"),
    ]


def test_preserves_edge_case_rows_and_all_columns(spark):
    rows = make_edge_case_documents()
    documents_df = make_df(
        spark, [*rows, *(row | {"text": "to ann@example.org"} for row in rows)]
    )
    expected_df = make_df(
        spark, [*rows, *(row | {"text": "to [EMAIL]"} for row in rows)]
    )
    sanitised_df = with_sanitised_text(documents_df)
    assert sanitised_df.columns == documents_df.columns
    assert Counter(values(sanitised_df)) == Counter(values(expected_df))
