"""Spark SQL expression builders for finding and replacing text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. All expressions run in near-linear time in
the text length, regardless of the number of spans.
"""

from tallyhouse.llm.expressions import let, running


def match_spans(text: str, kind: str, pattern: str) -> str:
    """Find the spans of leftmost non-overlapping matches. Offsets are cumulative sums of match and gap lengths."""
    return let(
        f"transform(_values, (_value, _at) -> struct('{kind}' AS kind, _ends[_at] - length(_value) AS start,"
        " _ends[_at] AS end, _value AS value))",
        _values=f"regexp_extract_all({text}, r'{pattern}', 0)",
        _gaps=f"if(size(_values) > 0, split({text}, r'{pattern}'), NULL)",
        _ends=running(
            "transform(_values, (_value, _at) -> length(_gaps[_at]) + length(_value))"
        ),
    )


def drop_nested_spans(spans: str) -> str:
    """Sort spans by start and drop any contained in another. For identical ranges, keep the first in the list."""
    keyed = f"transform({spans}, (_span, _at) -> struct(_span.start, -_span.end AS reach, _at AS rank, _span AS span))"
    return let(
        "filter(_ordered, (_span, _at) -> _at = 0 OR _span.end > _covered[_at - 1])",
        _ordered=f"sort_array({keyed}).span",
        _covered=running("_ordered.end", "greatest({}, {})"),
    )


def replace_spans(text: str, edits: str) -> str:
    """Substitute each span's replacement into the text. ``edits`` must be the output of ``drop_nested_spans``.

    The text is sliced as UTF-32, whose fixed width allows indexing without a scan. Each slice is prefixed with a
    byte order mark so that the decoder cannot mistake a character of the text for one.
    """

    def slice_text(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(_wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    preceding_text = slice_text("coalesce(get(_edits, _at - 1).end, 0)", "_edit.start")
    tail = slice_text("coalesce(try_element_at(_edits, -1).end, 0)", f"length({text})")
    return let(
        f"concat_ws('', transform(_edits, (_edit, _at) -> concat({preceding_text}, _edit.replacement)), {tail})",
        _edits=edits,
        _wide=f"encode({text}, 'UTF-32')",
    )


def format_spans(spans: str) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, _span -> concat_ws(':', _span.kind, _span.start, _span.end)), ',')"
