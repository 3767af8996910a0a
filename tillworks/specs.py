"""Reference implementations of the jobs in plain DuckDB SQL.

Each package has a `sql` directory with one file per result. The queries define the expected output
as simply as possible, are not optimized for scale, and support finite amounts only. Tests compare
job output against them; the jobs never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in sorted(_ROOT.glob("*/sql/*.sql"))}

SPEC_NAMES = frozenset(_SQL_FILES)


def statement(name: str, from_exports: bool = False) -> str:
    """Build the full query for one result, against views named after the dataset's tables."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"), from_exports)


def prepend_ctes(query: str, from_exports: bool = False) -> str:
    """Recursively resolve the SQL files that a query references by name and prepend them as CTEs.

    The `raw_*` tables are the dataset's typed tables or, with `from_exports`, its parsed lines.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                source = name.replace("raw_", "bronze_") if from_exports else name
                cte_sql = _SQL_FILES[source].read_text(encoding="utf-8")
                resolve_dependencies(cte_sql)
                ctes[name] = cte_sql

    resolve_dependencies(query)
    ctes["result"] = query
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"
