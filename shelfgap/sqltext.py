"""Renders the reference SQL for the queries, stored in each package's `sql` folder.

The statements target DuckDB and share no code with the Spark jobs, so tests can compare the two.
In a statement, `${as_of}` is the audit date, `${name}` inlines another statement, and `${name-7}` inlines
that statement as of seven days earlier (`${name+7}` for seven days later).
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

from shelfgap.domain import DEFAULT_AUDIT_DAY

_PLACEHOLDER = re.compile(r"\$\{(\w+)([-+]\d+)?\}")


def render_statement(
    name: str, as_of: date = DEFAULT_AUDIT_DAY, search_paths: Iterable[Path] = ()
) -> str:
    """Return the statement `name` with its placeholders expanded. `search_paths` adds more packages to search."""
    roots = [Path(__file__).parent, *search_paths]
    sql_files = {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}

    def expand(statement_name: str, day: date) -> str:
        def replace_placeholder(match: re.Match) -> str:
            placeholder = match[1]
            shifted_day = day + timedelta(days=int(match[2] or 0))
            return (
                f"DATE '{shifted_day}'"
                if placeholder == "as_of"
                else f"(\n{expand(placeholder, shifted_day)})"
            )

        return _PLACEHOLDER.sub(
            replace_placeholder, sql_files[statement_name].read_text(encoding="utf-8")
        )

    return expand(name, as_of)
