"""Detect personally identifiable information (PII) in text using a Spark SQL expression."""

from dataclasses import dataclass

from tallyhouse.llm.spans import match_spans

_DIGITS = "regexp_replace(_span.value, '[^0-9]', '')"
_CARD_SUFFIX_PATTERN = r"(?:[0-9]{15,18}|[0-9]{3}(?:[\x20-][0-9]{4}){3})"
_LUHN_TERM = (
    "if(_at % 2 = 1, int(substr('0246813579', int(_digit) + 1, 1)), int(_digit))"
)
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (_digit, _at) -> {_LUHN_TERM})"
_LUHN_SUM = f"aggregate({_LUHN_TERMS}, 0, (_sum, _next) -> _sum + _next)"
_IS_CARD = f"length({_DIGITS}) BETWEEN 16 AND 19 AND {_LUHN_SUM} % 10 = 0"


@dataclass(frozen=True)
class Identifier:
    """A PII detection rule: a regex, a validation predicate on ``_span``, a normalized entity expression and a mask.

    Texts that do not contain the substring ``needs`` are skipped.
    """

    pattern: str
    valid: str
    entity: str
    mask: str
    needs: str = ""


# Possessive quantifiers and lookbehinds do not change the matches. They keep Java's matcher linear and avoid stack overflows.
IDENTIFIERS = {
    "email": Identifier(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "lower(_span.value)",
        "[EMAIL]",
        "@",
    ),
    "ip": Identifier(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        r"forall(split(_span.value, r'\.'), _part -> try_cast(_part AS INT) <= 255)",
        "_span.value",
        "[IP]",
    ),
    "card": Identifier(r"[0-9](?:[\x20-]?[0-9])++", _IS_CARD, _DIGITS, "[CARD]"),
    "phone": Identifier(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 8 AND 15",
        _DIGITS,
        "[PHONE]",
        "+",
    ),
    # Match numbers adjacent to another number, where the combined digit sequence fails the validation above.
    "crowded_card": Identifier(
        rf"[0-9](?:(?<=[0-9][\x20-].){_CARD_SUFFIX_PATTERN}(?![0-9])|(?<![0-9].){_CARD_SUFFIX_PATTERN}(?=[\x20-][0-9]))",
        _IS_CARD,
        _DIGITS,
        "[CARD]",
    ),
    "crowded_phone": Identifier(
        r"\+[0-9]{1,3}\x20?\([0-9]{2,4}\)\x20?[0-9]{3}[\x20.-][0-9]{4}(?=[\x20().-]++[0-9])",
        "true",
        _DIGITS,
        "[PHONE]",
        "+",
    ),
}


def identifier_spans(text_expr: str) -> str:
    """Build an expression for the PII spans in a text, ordered by kind and start offset.

    Each span includes its ``entity`` hash and ``replacement``. Null text produces an empty array.
    """

    def build_spans_expr(kind: str, identifier: Identifier) -> str:
        spans_expr = f"filter({match_spans(text_expr, kind, identifier.pattern)}, _span -> {identifier.valid})"
        entity_expr = f"xxhash64('{identifier.mask}', {identifier.entity})"
        struct_expr = f"struct(_span.kind, _span.start, _span.end, {entity_expr} AS entity, '{identifier.mask}' AS replacement)"
        return f"if(contains({text_expr}, '{identifier.needs}'), transform({spans_expr}, _span -> {struct_expr}), array())"

    span_exprs = ", ".join(
        build_spans_expr(kind, identifier) for kind, identifier in IDENTIFIERS.items()
    )
    return f"if({text_expr} RLIKE '[0-9@]', concat({span_exprs}), array())"
