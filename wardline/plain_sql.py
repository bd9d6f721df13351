"""Reference DuckDB SQL implementations of the jobs, used to validate the Spark plans on single-machine data.

Each statement lives in `sql/<name>.sql` next to the job's code and favours simplicity over scalability. An
optional `-- uses: a, b` header on the first line lists the statements it depends on. Macros such as
`@id(cell)` expand to the expressions in `CELL_MACROS`.
"""

from __future__ import annotations

import re
from pathlib import Path

CELL_MACROS = {
    "entry": r"nullif(regexp_extract($1, '''$2'':\s*''([^'']*)''', 1), '')",
    "id": r"split_part(regexp_extract($1, '''reference'':\s*''([^'']*)''', 1), '/', 2)",
    "codes": r"regexp_extract_all($1, '''code'':\s*''?([A-Za-z0-9.]+)', 1)",
    "value": r"""[
        text::DOUBLE FOR text IN [regexp_extract($1, '''value'':\s*([^,}]*?)\s*([,}]|$)', 1)]
        IF regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
    ][1]""",
    "time": r"""CASE
        WHEN regexp_full_match(
            $1, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
        THEN try_cast(regexp_extract($1, '\d{4}-\d\d-\d\d(.\d\d:\d\d:\d\d(\.\d{1,6})?)?') AS TIMESTAMP)
            - coalesce((nullif(regexp_extract($1, ':\d\d[.\d]*\+?(-?\d\d:\d\d) *$', 1), '') || ':00')::INTERVAL,
                       INTERVAL 0 HOUR)
    END""",
}


class SqlStatements:
    """Registry of the SQL files in this package and any extra directories, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for sql_dir in sql_dirs
            for path in sql_dir.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def standalone(self, name: str) -> str:
        """Build a query with its dependencies inlined as CTEs. The raw tables must exist as unprefixed views."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in self._in_order(name)
        )
        return expand_cell_macros(f"WITH {ctes}\nSELECT * FROM {name}")

    def _in_order(self, name: str) -> list[str]:
        header = re.match(r"-- uses: (.*)", self._texts[name])
        deps = [
            dep
            for direct_dep in (header[1].split(", ") if header else [])
            for dep in self._in_order(direct_dep)
        ]
        return list(dict.fromkeys([*deps, name]))


def expand_cell_macros(sql: str) -> str:
    """Expand each `@macro(column)` call in the SQL."""
    return re.sub(r"@(\w+)\(([^()]*)\)", _expand_macro_call, sql)


def _expand_macro_call(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        CELL_MACROS[call[1]],
    )
