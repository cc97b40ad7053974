"""Information-theoretic PII sanitisation (Sánchez and Batet, JASIST 2016), implemented entirely in Spark SQL.

Masking an identifier is not enough if the surrounding terms can re-identify the person. The protected entities are
the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. An entity c has information content
``-log p(c)``, of which a term t discloses ``log(p(c, t) / (p(c) p(t)))`` (their pointwise mutual information), where
p is the fraction of all documents. In documents that mention c, a term that discloses too much is generalised to a
prefix, or removed if the prefix also discloses too much.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.llm.expressions import let
from tallyhouse.llm.identifiers import identifier_spans
from tallyhouse.llm.joins import ROWS_PER_SALT, salted_join
from tallyhouse.llm.spans import match_spans, replace_spans, drop_nested_spans
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    aggregate_by,
)
from tallyhouse.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds that determine which terms are sanitised.

    A term may disclose less than ``max_share`` of an entity's information content. Each entity is scored against
    every co-occurring term. A pair found in at least ``least_texts`` distinct texts needs no significance test. A
    rarer pair counts only if the probability of any corpus term co-occurring with the entity that often by chance is
    at most ``significance``; without this test, every word that occurs once would count as full disclosure.
    A generalised term keeps its first ``stem_length`` characters.
    """

    max_share: float = 0.9
    least_texts: int = 3
    stem_length: int = 3
    significance: float = 0.05


def sanitise(
    documents: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the changed ``spans`` of the original text for each input row.

    ``spans`` lists identifiers first, ordered by kind and start, followed by terms. Where spans overlap, the earlier
    one is replaced in full and only the remainder of the later one is replaced. Null or empty texts are unchanged
    and have no spans. Texts are not truncated. Duplicate rows contribute to every probability, count as one distinct
    text and get identical results. Null ids are preserved, other columns are ignored, and empty input gives empty
    output.
    """
    return project(
        _sanitise_documents(documents.select("doc_id", "text"), limits),
        "carried.doc_id",
        "text",
        "spans",
    )


def with_sanitised_text(
    documents: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Sanitise ``text`` as in ``sanitise``, preserving all rows and all other columns regardless of their names."""
    df = _sanitise_documents(documents, limits)
    return df.select(
        df["carried"].withField("text", df["text"]).alias("carried")
    ).select("carried.*")


def _sanitise_documents(documents: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Sanitise documents. Only those with an identifier are materialized and shuffled; the rest pass through."""
    scanned = prevent_filter_pushdown(
        project(documents, carried="struct(*)", spans=identifier_spans("text")), "spans"
    )
    pii_docs = materialize(
        extend(scanned.filter("size(spans) > 0"), text_key="xxhash64(carried.text)"),
        "holders",
    )
    texts = _texts_with_entities(pii_docs)
    term_spans = _term_spans(
        texts, _find_disclosing_features(texts, documents, limits), limits
    )

    joined = salted_join(pii_docs, term_spans, "text_key", "carried.doc_id", "left")
    with_edits = prevent_filter_pushdown(
        extend(
            joined, edits=drop_nested_spans("concat(spans, coalesce(terms, array()))")
        ),
        "edits",
    )
    term_positions = [
        _span_positions(f"filter(edits, _edit -> _edit.kind = '{kind}')")
        for kind in (GENERALISED, REMOVED)
    ]
    sanitised = project(
        with_edits,
        "carried",
        text=replace_spans("carried.text", "edits"),
        spans=f"concat({_span_positions('spans')}, {', '.join(term_positions)})",
    )
    return sanitised.union(
        project(
            scanned.filter("size(spans) = 0"),
            "carried",
            "carried.text",
            _span_positions("spans"),
        )
    )


def _texts_with_entities(pii_docs: DataFrame) -> DataFrame:
    """Return each distinct text with its row count (``copies``) and its ``entities``.

    Entities that occur in exactly the same texts have identical statistics and are deduplicated, so a directory of
    thousands of addresses costs no more than a single address.
    """
    exploded = project(
        pii_docs, "text_key", entity="explode(array_distinct(spans.entity))"
    )
    mentions = aggregate_by(exploded, ["text_key", "entity"], text_rows="count(*)")
    entities = aggregate_by(
        mentions,
        ["entity"],
        copies="count(*)",
        entity_rows="sum(text_rows)",
        key="bit_xor(text_key)",
    )
    entities = materialize(entities, "entities")
    entities_by_text = aggregate_by(
        salted_join(mentions, entities, "entity", "text_key"),
        ["text_key"],
        copies="max(text_rows)",
        entities="collect_set(struct(key AS entity, entity_rows, copies AS entity_texts))",
    )
    distinct_texts = project(pii_docs, "text_key", "carried.text").dropDuplicates(
        ["text_key"]
    )
    return materialize(
        distinct_texts.join(entities_by_text, "text_key"), "texts-with-entities"
    )


def _find_disclosing_features(
    texts: DataFrame, documents: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the (``text_key``, ``feature``) pairs where a term or stem discloses one of the text's entities."""
    corpus_size = documents.count()
    corpus_features = project(
        documents, feature=f"explode({_extract_features('text', limits)})"
    )
    doc_frequencies = materialize(
        aggregate_by(corpus_features, ["feature"], copies="count(*)"),
        "term-frequencies",
    )

    text_features = project(
        texts,
        "text_key",
        "entities",
        text_rows="copies",
        features=_extract_features("text", limits),
    )
    cooccurrences = project(
        text_features, "text_key", "text_rows", "features", "inline(entities)"
    )
    cooccurrences = extend(
        extend(cooccurrences, feature="explode(features)"),
        pair="xxhash64(entity, feature)",
    )
    group_keys = ["pair", "feature", "entity_rows", "entity_texts"]
    pairs = aggregate_by(
        cooccurrences, group_keys, together="sum(text_rows)", texts="count(*)"
    )
    pairs = salted_join(pairs, doc_frequencies, "feature", "pair")
    information = f"ln({corpus_size} / entity_rows)"
    disclosed_share = (
        f"try_divide({information} + ln(together / copies), {information})"
    )
    log_p_bound = (
        f"ln({doc_frequencies.count()}) + {_log_cooccurrence_bound(corpus_size)}"
    )
    is_significant = f"(texts >= {limits.least_texts} OR {log_p_bound} <= ln({limits.significance}D))"
    is_disclosing = f"{disclosed_share} >= {limits.max_share}D AND {is_significant}"
    scored = project(pairs, "pair", "feature", copies="texts", reveals=is_disclosing)
    # Keep non-disclosing pairs only if the join needs their counts to salt skewed keys.
    scored = scored.filter(f"reveals OR copies > {ROWS_PER_SALT}")
    matched = salted_join(
        cooccurrences.select("text_key", "pair"),
        materialize(scored, "disclosures"),
        "pair",
        "text_key",
    )
    return materialize(
        matched.filter("reveals").select("text_key", "feature").distinct(),
        "revealing-terms",
    )


def _log_cooccurrence_bound(corpus_size: int) -> str:
    """Build SQL for the log of an upper bound on the probability of ``texts`` term-entity co-occurrences by chance.

    For a term in k of N texts and an entity in n, the bound for t co-occurrences is C(k, t) C(n, t) / C(N, t).
    Duplicates of the entity's texts are not independent evidence and are counted once.
    """
    term_texts = "copies - together + texts"
    total_texts = f"{corpus_size} - entity_rows + entity_texts"
    factor = f"({term_texts} - _met) / (_met + 1) * (entity_texts - _met) / ({total_texts} - _met)"
    return f"aggregate(sequence(0, texts - 1), 0D, (_sum, _met) -> _sum + ln({factor}))"


def _term_spans(
    texts: DataFrame, disclosures: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return ``copies`` and the spans of the disclosing ``terms`` for each ``text_key`` that has any."""
    occurrences = project(
        texts,
        "text_key",
        "copies",
        f"inline({match_spans('text', 'term', _TERM_PATTERN)})",
    )
    occurrences = extend(occurrences, feature="lower(value)").join(
        disclosures, ["text_key", "feature"], "left_semi"
    )
    stems = project(
        disclosures.filter("endswith(feature, '*')"),
        "text_key",
        stem="feature",
        stem_reveals="true",
    )
    with_stems = extend(occurrences, stem=_stem("feature", limits)).join(
        stems, ["text_key", "stem"], "left"
    )
    can_generalise = f"stem_reveals IS NULL AND length(value) > {limits.stem_length}"
    span = (
        f"struct(if({can_generalise}, '{GENERALISED}', '{REMOVED}') AS kind, start, end, bigint(NULL) AS entity,"
        f" if({can_generalise}, {_stem('value', limits)}, '[REMOVED]') AS replacement)"
    )
    return materialize(
        aggregate_by(with_stems, ["text_key", "copies"], terms=f"collect_list({span})"),
        "term-spans",
    )


def _extract_features(text: str, limits: DisclosureLimits) -> str:
    """Build SQL for the distinct lower-case terms of a text and their stems."""
    return let(
        f"array_union(_terms, transform(_terms, _term -> {_stem('_term', limits)}))",
        _terms=f"transform(array_distinct(regexp_extract_all({text}, r'{_TERM_PATTERN}', 0)), _term -> lower(_term))",
    )


def _stem(term: str, limits: DisclosureLimits) -> str:
    return f"concat(left({term}, {limits.stem_length}), '*')"


def _span_positions(spans: str) -> str:
    return f"transform({spans}, _span -> struct(_span.kind, _span.start, _span.end))"
