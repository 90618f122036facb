"""Reference SQL definitions that the tests compare the Spark queries against.

Each lives in the `sql` folder beside its query and is written for DuckDB, over the input tables. A file
may depend on other definitions, which it declares in a comment line that starts with `-- uses:`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or None if it has no definition."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return statement(path.read_text(encoding="utf-8")) if path.exists() else None


def statement(sql: str) -> str:
    """Build a self-contained statement by prepending the SQL's dependencies as common table expressions."""
    ctes = {**_resolve_dependencies(sql), "result": sql}
    return (
        "with "
        + ",\n".join(f"{name} as (\n{body})" for name, body in ctes.items())
        + "\nselect * from result"
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
            body = path.read_text(encoding="utf-8")
            dependencies |= {**_resolve_dependencies(body), name: body}
    return dependencies
