"""DuckDB reference queries for validating the Spark jobs against another engine.

Each SQL file is in the ``sql`` folder next to the code it validates, and reads the dataset's tables by name.
The placeholder ``{other}`` refers to the result of another file, and ``{other(rows)}`` to that file's result with its
``{input}`` bound to the file ``rows``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?:\(([a-z_]+)\))?\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_find_sql_files())


def statement(name: str) -> str:
    """Render the named SQL file as a self-contained statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def register_cte(query_name: str, input_name: str | None) -> str:
        cte_name = f"{query_name}_of_{input_name}" if input_name else query_name
        if cte_name not in ctes:
            sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
            sql = sql.replace("{input}", f"{{{input_name}}}").replace(
                "(input)}", f"({input_name})}}"
            )
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: register_cte(*match.groups()), sql
            )
        return cte_name

    register_cte(name, None)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
