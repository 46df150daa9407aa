"""Single-node reference SQL, in DuckDB's dialect, that defines the expected results of the exact queries.

Each statement is named after its query and stored in the ``sql`` folder next to the query's module. It is the
most concise definition of the result, and the tests compare the Spark query against it. ``$name`` expands to the
shared subquery in ``plans/sql/parts/name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
SQL_FILES = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def load_sql(query_name: str) -> str:
    """Load a query's reference SQL, which reads from views named after the input tables."""
    return _expand_includes(SQL_FILES[query_name])


def _expand_includes(path: Path) -> str:
    parts_dir = _PACKAGE_DIR / "plans" / "sql" / "parts"
    return re.sub(
        r"\$(\w+)",
        lambda match: f"({_expand_includes(parts_dir / f'{match[1]}.sql')})",
        path.read_text("utf-8"),
    )
