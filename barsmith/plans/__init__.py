"""Jobs: each takes a session and the folder holding the tables, reads the
tables it needs and returns the result DataFrame.

Some jobs come with DuckDB SQL (``sql/NAME.sql``) stating the same result
independently; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL that states what job ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
