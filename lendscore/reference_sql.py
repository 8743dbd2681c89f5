"""Reference SQL kept beside the queries it checks.

Some queries have a second, independent statement of their result as DuckDB
SQL over the data set's tables (registered as views under the table names).
Each lives in ``lendscore/queries/<query>.sql``.  A file may embed another
query's result with ``{{other_query}}``; the placeholder is replaced by that
query's SQL in parentheses.  Tests run both sides and compare.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*([a-z_0-9]+)\s*\}\}")


def _raw_files(extra_folders=()) -> dict[str, str]:
    folders = [resources.files("lendscore") / "queries", *extra_folders]
    return {
        f.name[: -len(".sql")]: f.read_text()
        for folder in folders
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
    text = raw[name]

    def sub(m: re.Match) -> str:
        inner = _expand(m.group(1), raw, seen + (name,))
        return "(\n" + _strip_comments(inner) + "\n)"

    return _INCLUDE.sub(sub, text)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def all_reference_sql(extra_folders=()) -> dict[str, str]:
    """Every reference statement, includes expanded; ``extra_folders`` adds more ``.sql`` files."""
    raw = _raw_files(extra_folders)
    return {name: _expand(name, raw) for name in sorted(raw)}


def reference_sql(name: str, extra_folders=()) -> str:
    return _expand(name, _raw_files(extra_folders))
