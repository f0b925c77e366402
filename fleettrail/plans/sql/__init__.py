"""Reference implementations of the plans in DuckDB SQL, over the tables of a dataset.

The statements favour readability over scalability, and the tests compare each plan with the statement of the same
name. In a SQL file, a ``{{name}}`` placeholder expands to another statement from this folder or ``parts``.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL text of a statement, recursively expanding its placeholders into subqueries."""
    folder = resources.files(__name__)
    file = (
        folder / f"{name}.sql" if name in names() else folder / "parts" / f"{name}.sql"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1])})",
        file.read_text(encoding="utf-8"),
    )
