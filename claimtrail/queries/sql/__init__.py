"""Reference implementations of each query in DuckDB SQL over the source tables.

The statements favour clarity over speed and share no logic with the Spark code, which is tested
against them. A statement can declare dependencies on others with a `-- uses: a, b` line.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named statement as executable SQL, including its dependencies."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(sql: str) -> str:
    """Prepend the dependencies of `sql` as common table expressions."""
    ctes = [
        f"{name} AS (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
    ]
