"""Detect credentials in text using fixed regex patterns and formats inferred from labelled examples.

Pattern matches serve as labelled examples, so if a key is assigned to ``token`` in some documents, similar keys are
also detected outside an assignment.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import literal
from tallyhouse.llm.automata import BOUNDARY, Format, build_bigram_automaton
from tallyhouse.llm.expressions import let
from tallyhouse.llm.spans import match_spans, drop_nested_spans
from tallyhouse.llm.tasks import build_list_array, sizes_to_offsets
from tallyhouse.operators.frames import prevent_filter_pushdown, project, aggregate_by
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shipping import ship_library

_SYMBOL = "[A-Za-z0-9+/_.=-]"
_OUTER_SYMBOL = "[A-Za-z0-9+/_=-]"
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?({_SYMBOL}+)"
PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
INFERRED = "inferred"
_MIN_ASSIGNED_LENGTH = 6
_CREDENTIAL = f"if(_span.kind = 'assign', regexp_extract(_span.value, r'{_ASSIGNMENT}', 1), _span.value)"


@dataclass(frozen=True)
class InferenceSettings:
    """Settings for learning credential formats and scoring candidates.

    Each format is learned from at most ``max_examples`` distinct credentials of up to ``max_example_length``
    characters. A run of credential characters is a candidate if it is at least as long as either the shortest
    labelled credential or ``least_length``. It is reported if its log-likelihood under some format exceeds that
    under a background model of the corpus's other candidates by at least ``least_log_odds``.
    """

    max_examples: int = 1000
    max_example_length: int = 256
    significance: float = 0.001
    least_length: int = 16
    least_log_odds: float = 10.0


def scan_secrets(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    settings: InferenceSettings = InferenceSettings(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected credentials for each input row.

    Each span has a ``kind``, ``start``, ``end`` and best-fitting ``format``. Offsets are in code points, and spans
    are sorted by start, then in ``PATTERNS`` order. An assignment's span starts at its keyword. ``labelled`` adds
    known credentials in ``format`` and ``credential`` columns; rows with nulls are ignored. Ties between formats go
    to the first by name. If there are no examples, only the patterns apply.

    Null or empty texts have no spans, and texts are not truncated. Duplicate rows get identical results, null ids
    are preserved, other columns are ignored, and empty input gives empty output. Detected secrets are written to the
    scratch directory, so it needs the same protection as the corpus.
    """
    ship_library(documents.sparkSession)
    scanned = materialize(
        _find_spans_and_candidates(documents, settings.least_length),
        "secret-candidates",
    )
    examples = project(
        project(scanned, _span="explode(spans)"),
        format="_span.kind",
        credential=_CREDENTIAL,
    )
    if labelled is not None:
        examples = examples.union(labelled.select("format", "credential"))
    formats = learn_formats(examples, settings)

    # The minimum credential length is only known now. Short runs are common, so rescan only if one could match.
    min_length = (
        _filter_valid_examples(examples, settings)
        .agg(F.min(F.length("credential")))
        .first()[0]
    )
    if min_length is not None and min_length < settings.least_length:
        scanned = materialize(
            _find_spans_and_candidates(documents, min_length), "secret-candidates"
        )

    # Credentials among the candidates would contaminate the background model, so a first scoring pass excludes them.
    candidates = project(scanned, "candidates.value")
    all_bigrams = _count_bigrams(candidates)
    first_pass = candidates.withColumn(
        "formats",
        _build_format_scorer(formats, all_bigrams, settings.least_log_odds / 2)(
            "value"
        ),
    )
    likely_secrets = project(
        first_pass, value="filter(value, (_value, _at) -> formats[_at] IS NOT NULL)"
    )
    score_udf = _build_format_scorer(
        formats, all_bigrams - _count_bigrams(likely_secrets), settings.least_log_odds
    )
    scored = scanned.withColumn("formats", score_udf("candidates.value"))

    def with_sort_keys(spans: str, rank: str, format_name: str) -> str:
        span = f"struct(_span.kind, _span.start, _span.end, {format_name} AS format)"
        return f"transform({spans}, (_span, _at) -> struct(_span.start, {rank} AS rank, {span} AS span))"

    all_spans = f"concat({with_sort_keys('spans', '_at', '_span.kind')}, {with_sort_keys('candidates', 'size(spans)', 'formats[_at]')})"
    return project(
        scored,
        "doc_id",
        spans=f"sort_array(filter({all_spans}, _entry -> _entry.span.format IS NOT NULL)).span",
    )


def learn_formats(
    examples: DataFrame, settings: InferenceSettings = InferenceSettings()
) -> dict[str, Format]:
    """Fit one model per ``format``, sampling its credentials by lowest hash. Assumes few distinct formats."""
    valid_examples = materialize(
        _filter_valid_examples(examples, settings).distinct(), "labelled-credentials"
    )

    def fit_format(name: str) -> Format:
        format_examples = valid_examples.filter(f"format = {literal(name)}").orderBy(
            F.xxhash64("credential")
        )
        return Format(
            [row.credential for row in format_examples.take(settings.max_examples)],
            settings.significance,
        )

    return {
        name: fit_format(name)
        for name in sorted(
            row.format for row in valid_examples.select("format").distinct().collect()
        )
    }


def _filter_valid_examples(
    examples: DataFrame, settings: InferenceSettings
) -> DataFrame:
    is_well_formed = (
        rf"credential RLIKE r'\A{_SYMBOL}{{1,{settings.max_example_length}}}\z'"
    )
    return examples.filter(f"format IS NOT NULL AND {is_well_formed}")


def _find_spans_and_candidates(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the pattern matches as ``spans``, and the ``candidates`` not contained in any match."""
    text = "coalesce(text, '')"
    matches = f"concat({', '.join(match_spans(text, kind, pattern) for kind, pattern in PATTERNS.items())})"
    runs = match_spans(
        text,
        INFERRED,
        f"{_OUTER_SYMBOL}{_SYMBOL}{{{min_length - 1},}}(?<={_OUTER_SYMBOL})",
    )
    spans = (
        f"filter({matches}, _span -> length({_CREDENTIAL}) >= {_MIN_ASSIGNED_LENGTH})"
    )
    scanned = prevent_filter_pushdown(
        project(documents, "doc_id", spans=spans, runs=runs), "spans", "runs"
    )
    unmatched_runs = f"filter({drop_nested_spans('concat(spans, runs)')}, _span -> _span.kind = '{INFERRED}')"
    return project(
        scanned,
        "doc_id",
        "spans",
        candidates=f"if(size(spans) = 0, runs, {unmatched_runs})",
    )


def _count_bigrams(candidates: DataFrame) -> Counter[str]:
    """Count character bigrams in the ``value`` arrays. At most a few thousand counts are collected to the driver."""
    bigrams = "transform(sequence(1, length(_bytes) - 1), _at -> string(substring(_bytes, _at, 2)))"
    padded_bigrams = let(
        bigrams, _bytes=f"binary(concat('{BOUNDARY}', value, '{BOUNDARY}'))"
    )
    exploded = project(
        project(candidates, value="explode(value)"), pair=f"explode({padded_bigrams})"
    )
    return Counter(dict(aggregate_by(exploded, ["pair"], uses="count(*)").collect()))


def _build_format_scorer(
    formats: Mapping[str, Format], background_bigrams: Counter[str], min_log_odds: float
) -> Callable:
    """Build a UDF that maps each candidate in an array to its most likely format, or null below ``min_log_odds``."""
    background = build_bigram_automaton(background_bigrams)

    def predict_format(candidate: str) -> str | None:
        log_likelihoods = {
            name: automaton.log_likelihood(candidate)
            for name, automaton in formats.items()
        }
        best = max(log_likelihoods, key=log_likelihoods.get, default=None)
        return (
            best
            if formats
            and log_likelihoods[best] - background.log_likelihood(candidate)
            >= min_log_odds
            else None
        )

    def predict_formats(candidates: pa.Array) -> pa.Array:
        names = pa.array(
            map(predict_format, candidates.flatten().to_pylist()), pa.string()
        )
        return build_list_array(
            sizes_to_offsets(candidates.value_lengths().to_numpy()), names
        )

    return F.arrow_udf(predict_formats, "array<string>")
