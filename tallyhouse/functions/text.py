"""SQL string helpers for literals, labels and keys."""

from collections.abc import Iterable

Label = str | int | float | None


def literal(value: Label) -> str:
    """Convert a Python value to an escaped SQL literal. Safe for strings taken from the data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # "${" would trigger variable substitution, even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[Label]) -> str:
    """Build an IN predicate that is false when the value is null or ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def case_when(cases: Iterable[tuple[str, Label]], otherwise: Label) -> str:
    """Build a CASE expression that returns the label of the first true condition. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def is_blank(text: str) -> str:
    """Check whether a raw string is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def all_non_empty(*exprs: str) -> str:
    """Build a filter condition requiring every string to be non-null and non-empty. Expects trimmed input."""
    return "(" + " AND ".join(f"{expr} != ''" for expr in exprs) + ")"


def slugify(text: str) -> str:
    """Normalize a string for use in a dimension key: uppercase it and replace spaces with underscores."""
    return f"replace(upper({text}), ' ', '_')"


def fingerprint(exprs: Iterable[str]) -> str:
    """Hash several strings with SHA-256. Length prefixes distinguish nulls, empty strings and field boundaries."""
    parts = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in exprs
    )
    return f"unhex(sha2(concat_ws(',', {parts}), 256))"
