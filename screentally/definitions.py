"""Reference SQL definitions of the exact (non-approximate) queries.

Each package has one ``sql/<name>.sql`` file per query. The SQL runs in DuckDB over the tables of a data directory
and favours clarity over speed; the tests compare Spark's results against it. A first line of the form
``-- uses: a, b`` declares the definitions that a file depends on.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file, searching this package and ``extra_roots``."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def load_definition(name: str, *extra_roots: Path) -> str:
    """Return a definition as one self-contained SQL statement, with its dependencies as CTEs."""
    files = find_definition_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
