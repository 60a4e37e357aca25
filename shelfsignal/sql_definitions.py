"""Reference SQL definitions of queries, used to verify the output of the Spark jobs.

Each definition is written for DuckDB, over views named after the raw tables, and is stored in the
``sql`` directory next to the query's code. Its header lines declare the definitions it depends on,
which become common table expressions::

    -- uses: sales_rows
    -- uses: weekly_rows with sales_rows = early_sales as early_weeks

The second form applies a definition to a different input.
"""

import inspect
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

_USES_PATTERN = re.compile(
    r"^-- uses: (\S+)(?: with (\w+) = (\w+) as (\w+))?\n", re.MULTILINE
)
_LIBRARY_FOLDERS = sorted(Path(__file__).parent.glob("*/sql"))


def get_sql_definition(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or ``None`` if it has no definition."""
    query = query.func if isinstance(query, partial) else query
    sql_file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_file.exists():
        return None
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(sql_file).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_body(sql_file)})"
        if ctes
        else _read_sql_body(sql_file)
    )


def _read_sql_body(sql_file: Path) -> str:
    return _USES_PATTERN.sub("", sql_file.read_text(encoding="utf-8"))


def _find_definition_file(name: str, near: Path) -> Path:
    for search_dir in (near.parent, *_LIBRARY_FOLDERS):
        if (search_dir / f"{name}.sql").exists():
            return search_dir / f"{name}.sql"
    raise FileNotFoundError(f"{near} uses {name}, which is not defined")


def _resolve_dependencies(sql_file: Path) -> dict[str, str]:
    """Return the SQL of a file's transitive dependencies, keyed by name, in topological order."""
    definitions = {}
    for name, old_input, new_input, alias in _USES_PATTERN.findall(
        sql_file.read_text(encoding="utf-8")
    ):
        dependency = _find_definition_file(name, near=sql_file)
        definitions |= _resolve_dependencies(dependency)
        sql = (
            re.sub(rf"\b{old_input}\b", new_input, _read_sql_body(dependency))
            if alias
            else _read_sql_body(dependency)
        )
        definitions[alias or dependency.stem] = sql
    return definitions
