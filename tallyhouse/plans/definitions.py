"""Reference SQL definitions of the named queries, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests validate the Spark plans against them. A file that
begins with ``-- uses: a, b`` can reference those definitions as CTEs. DuckDB uses floating-point division, so
quotients are first rounded to nine decimal places to absorb the error, then to two.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(extra_dirs: Iterable[Path] = ()) -> dict[str, str]:
    """Load each ``.sql`` file under this package or ``extra_dirs`` as a standalone query on the raw tables, by name."""
    sql_files = [
        path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for directive in _USES_DIRECTIVE.findall(sql_by_name[name])
            for dep in directive.split(", ")
        ]
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in [*resolve_dependencies(direct_dep), direct_dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sql_by_name}
