"""Reference DuckDB SQL definitions of job results, used in tests and spot checks.

Each `.sql` file is stored next to the code it describes and reads tables through views of the same
name, as of the standard extract's timestamp. The queries favour readability over performance and
are never run by the jobs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load a SQL definition, recursively expanding each `${other}` reference into a subquery."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
