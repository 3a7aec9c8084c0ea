"""The queries restated in DuckDB's SQL, as a second opinion on their results.

Each statement is a `.sql` file beside the code that it describes, written for clarity and with no
thought of scale. A line `-- uses: a, b` makes the files of those names available as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_equivalent_sql(name: str) -> str:
    """The statement in the package's file `<name>.sql`, made self-contained."""
    found = list(_PACKAGE.rglob(f"{name}.sql"))
    if len(found) != 1:
        raise LookupError(f"expected one file {name}.sql, found {len(found)}")
    return prepend_dependencies(found[0].read_text(encoding="utf-8"))


def prepend_dependencies(statement: str) -> str:
    """Put the statements that this one uses in front of it."""
    uses = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses:
        return statement
    tables = ",\n".join(
        f"{name} AS (\n{load_equivalent_sql(name)})" for name in uses[1].split(", ")
    )
    return f"WITH {tables}\nSELECT * FROM (\n{statement})\n"
