"""Quality rules whose thresholds adapt to each language and source. Everything runs in Spark SQL.

German words are longer than English ones, and a site about programming is full of symbols, so no single cutoff
works everywhere. Each signal gets a quantile sketch per language and source, and a document fails if it lies far
outside the quartiles of its group.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import literal
from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.expressions import WHITE_SPACE, indexes, let, split_words
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.sources.scratch import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_POSITION_BITS = 31
_SALTS = 32
_QUANTILE_RANKS = {
    "bottom": 0.1,
    "lower": 0.25,
    "middle": 0.5,
    "upper": 0.75,
    "top": 0.9,
}


@dataclass(frozen=True)
class Signal:
    """A ratio of document metrics. ``least_spread`` is a fallback, used only when the median equals p10 or p90."""

    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.75, two_sided=True),
    "symbols": Signal("try_divide(n_symbols, n_words)", 0.04),
    "punctuation": Signal("try_divide(n_punctuation, word_chars)", 0.05),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.07),
    "repeated_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.12),
    "repeated_words": Signal("try_divide(n_repeat_words, n_words)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two fixed rules and the adaptive thresholds.

    A threshold lies ``reach`` times the spread beyond a quartile. The spread is twice the distance from the median to
    the nearer of p10 and p90, as low-quality documents may dominate the other tail, and at least the interquartile
    range. A source with fewer than ``least_documents`` in a language falls back to the language's thresholds, and a
    language below that minimum falls back to the corpus-wide ones.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    reach: float = 3.0
    least_documents: int = 100
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept`` and ``failed_signals`` for each input row.

    ``documents`` must have ``lang`` and ``source``, where null is grouped like any other value. A null or empty text
    has no words and fails the fixed rules. Texts are never truncated. Duplicate rows are each counted and get the same
    result. Null ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    evaluated = _apply_quality_rules(documents, "doc_id", rules)
    return project(
        evaluated, "carried.doc_id", *MEASURES, "base_failed", "kept", "failed_signals"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns regardless of their names."""
    return (
        _apply_quality_rules(documents, "*", rules).filter("kept").select("carried.*")
    )


def thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``bounds`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` thresholds."""
    values = project(
        metrics,
        "lang",
        "source",
        f"explode({_signal_values(rules)}) AS (signal, value)",
    )
    sketches = materialize(
        quantile_sketch.sketch(values, ["lang", "source", "signal"], "value"),
        "quality-sketches",
    )

    def compute_stats(output_col: str, *keys: str) -> DataFrame:
        quantiles = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, **_QUANTILE_RANKS
        )
        spread = "2 * least(middle - bottom, top - middle)"
        return project(
            quantiles,
            *keys,
            **{output_col: f"struct(weight, lower, upper, {spread} AS spread)"},
        )

    language_stats = _prefix_keys(
        compute_stats("language", "lang", "signal"), "lang", "signal"
    )
    group_stats = compute_stats("own", "lang", "source", "signal").join(
        language_stats, _null_safe_join_condition("lang", "signal")
    )
    has_min_documents = f"weight >= {rules.least_documents}"
    baselines = extend(
        group_stats.join(compute_stats("corpus", "signal"), "signal"),
        basis=f"CASE WHEN own.{has_min_documents} THEN own WHEN language.{has_min_documents} THEN language ELSE corpus END",
    )
    fallback_spread = _sql_map(
        {
            name: literal(float(signal.least_spread))
            for name, signal in rules.signals.items()
        }
    )
    two_sided = _sql_map(
        {name: str(signal.two_sided) for name, signal in rules.signals.items()}
    )
    spread = f"if(basis.spread > 0, basis.spread, {fallback_spread}[signal])"
    margin = f"{rules.reach} * greatest(basis.upper - basis.lower, {spread})"
    bounds = f"struct(if({two_sided}[signal], basis.lower - {margin}, 0) AS low, basis.upper + {margin} AS high)"
    return aggregate_by(
        baselines,
        ["lang", "source"],
        bounds=f"map_from_entries(collect_list(struct(signal, {bounds})))",
    )


def text_measures(text_expr: str) -> str:
    """Build a SQL expression for the struct of counts that the quality rules use."""
    count_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(_characters)",
        "n_symbols": "regexp_count(_marks, '[#*$%&|<>]')",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
        "n_lines": "size(_lines)",
        "n_capitals": r"regexp_count(_marks, r'\p{Lu}')",
        "n_punctuation": r"regexp_count(_marks, r'[\p{P}\p{S}]')",
    }
    return let(
        f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})",
        _words=split_words(text_expr),
        _characters="concat_ws('', _words)",
        # Lowercase ASCII letters make up most of a text and match none of the counted patterns, so strip them once.
        _marks="concat_ws('', regexp_extract_all(_characters, '[^a-z]+', 0))",
        _lines=rf"filter(split(coalesce({text_expr}, ''), '\n'), _line -> _line RLIKE r'[^{WHITE_SPACE}]')",
    )


def _count_repeated_words(words_expr: str) -> str:
    """Build a SQL expression that counts the words covered by a repeated n-gram.

    Each n-gram is packed into a long, with a truncated hash in the high bits and its position in the low bits.
    Sorting the longs finds the few candidate duplicates, and only those are then sorted and compared as strings.
    """

    def ngram_at(position: str) -> str:
        return ", ".join(
            f"{words_expr}[{position} + {offset}]" for offset in range(_REPEAT_WINDOW)
        )

    def has_same_hash(offset: int) -> str:
        return f"shiftrightunsigned(_key ^ get(_keys, _at + {offset}), {_POSITION_BITS}) = 0"

    starts = indexes(f"size({words_expr}) - {_REPEAT_WINDOW - 1}")
    position = f"int(_key & {(1 << _POSITION_BITS) - 1})"
    ngram_struct = f"struct(concat_ws(' ', {ngram_at(position)}) AS phrase, {position} AS position)"
    is_duplicate = "_window.phrase IN (get(_windows, _at - 1).phrase, get(_windows, _at + 1).phrase)"
    newly_covered = f"transform(_repeats, (_start, _at) -> least({_REPEAT_WINDOW}, get(_repeats, _at + 1) - _start))"
    return let(
        f"aggregate({newly_covered}, 0, (_total, _count) -> _total + _count)",
        _keys=f"sort_array(transform({starts}, _at -> shiftleft(xxhash64({ngram_at('_at')}), {_POSITION_BITS}) | _at))",
        _suspects=f"filter(_keys, (_key, _at) -> {has_same_hash(-1)} OR {has_same_hash(1)})",
        _windows=f"sort_array(transform(_suspects, _key -> {ngram_struct}))",
        _repeats=f"sort_array(filter(_windows, (_window, _at) -> {is_duplicate}).position)",
    )


def _apply_quality_rules(
    documents: DataFrame, passthrough_cols: str, rules: QualityRules
) -> DataFrame:
    """Materialize the text metrics once, derive thresholds from them, and join those back to evaluate each row."""
    metrics = project(
        documents,
        "lang",
        "source",
        f"inline(array({text_measures('text')}))",
        carried=f"struct({passthrough_cols})",
    )
    metrics = materialize(metrics, "measured-documents")
    group_thresholds = _prefix_keys(
        materialize(thresholds(metrics, rules), "quality-thresholds"), "lang", "source"
    )
    salted_metrics = extend(metrics, salt=f"pmod(hash(carried.doc_id), {_SALTS})")
    replicated_thresholds = extend(
        group_thresholds, their_salt=f"explode(sequence(0, {_SALTS - 1}))"
    )
    is_outlier = "(_signal, _value) -> _value < bounds[_signal].low OR _value > bounds[_signal].high"
    evaluated = extend(
        salted_metrics.join(
            replicated_thresholds,
            _null_safe_join_condition("lang", "source", "salt"),
            "left",
        ),
        base_failed=f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words",
        failed_signals=f"map_keys(map_filter({_signal_values(rules)}, {is_outlier}))",
    )
    return extend(evaluated, kept="NOT base_failed AND size(failed_signals) = 0")


def _signal_values(rules: QualityRules) -> str:
    return _sql_map({name: signal.ratio for name, signal in rules.signals.items()})


def _sql_map(entries: Mapping[str, str]) -> str:
    return f"map({', '.join(f'{literal(name)}, {value}' for name, value in entries.items())})"


def _prefix_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumnsRenamed({key: f"their_{key}" for key in keys})


def _null_safe_join_condition(*keys: str):
    return F.expr(" AND ".join(f"{key} <=> their_{key}" for key in keys))
