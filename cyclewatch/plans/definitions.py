"""Reference SQL definitions of job results, in DuckDB's dialect.

Each definition specifies a job's expected output without regard to scalability, and the tests
compare the job against it. In a SQL file, `${name}` expands to the named definition as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained query over the input tables, recursively inlining references."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
