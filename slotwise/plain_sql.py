"""Reference queries in plain DuckDB SQL, used to validate the Spark results.

Each package stores its queries in ``sql/<name>.sql``. A query can reference other results by name
if it declares them as dependencies in a comment line: ``-- uses: first, second``.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by result name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def plain_sql(name: str) -> str:
    """Build the complete query for result ``name``, over views named after the input tables."""
    files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
