"""Spark SQL expression builders for word splitting and array operations."""

# A word is a contiguous sequence of characters outside this set.
WHITE_SPACE = r"\x20\x09-\x0D"


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each binding may reference earlier ones.

    Each binding is evaluated once per row. Spark would otherwise re-evaluate it for every array element when it is
    referenced inside a lambda.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def split_words(text_expr: str) -> str:
    """Build an expression that splits text into words. Null text produces an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), r'[^{WHITE_SPACE}]+', 0)"


def indexes(count_expr: str) -> str:
    """Build an expression for the array 0 to ``count_expr - 1``, which is empty if the count is not positive."""
    return f"if({count_expr} > 0, sequence(0, {count_expr} - 1), array())"


def running(array_expr: str, combine_template: str = "{} + {}") -> str:
    """Build a prefix scan over non-negative numbers, using any associative operator (a cumulative sum by default).

    The stride doubles on each pass, so the scan takes O(n log n) steps.
    """
    strides_expr = f"transform({indexes('CAST(ceil(log2(size(_terms) + 1)) AS INT)')}, _step -> shiftleft(1, _step))"
    combine_expr = combine_template.format(
        "_term", "coalesce(get(_folds, _at - _reach), 0)"
    )
    scan_expr = f"aggregate({strides_expr}, _terms, (_folds, _reach) -> transform(_folds, (_term, _at) -> {combine_expr}))"
    return let(scan_expr, _terms=array_expr)
