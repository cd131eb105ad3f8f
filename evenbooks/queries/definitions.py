"""Assemble the queries' SQL definitions into standalone statements.

Each file contains one SELECT. A header such as `-- uses: silver_gl, silver_sl` on the first line lists
the files it depends on, which are prepended as common table expressions (CTEs). `name = other`
substitutes the full result of `other` for `name`, applying the same logic to a different input.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Return a standalone DuckDB statement for each file in `sql/` and `extra_folders`, keyed by name."""
    paths = [
        path for folder in (SQL_FOLDER, *extra_folders) for path in folder.glob("*.sql")
    ]
    sql_by_name = {path.stem: path.read_text() for path in paths}
    return {name: _assemble_query(name, sql_by_name) for name in sql_by_name}


def _assemble_query(query_name: str, sql_by_name: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        header_match = re.match(r"-- uses: (.*)", sql_by_name[name])
        for dependency in header_match[1].split(", ") if header_match else []:
            cte_name, _, override_name = dependency.partition(" = ")
            if override_name:
                ctes[cte_name] = _assemble_query(override_name, sql_by_name)
            elif cte_name not in ctes:
                add_cte(cte_name)
        ctes[name] = sql_by_name[name]

    add_cte(query_name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {query_name}\n"
