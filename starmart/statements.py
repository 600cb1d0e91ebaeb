"""Reference SQL statements for the job outputs, in DuckDB's dialect.

They are stored in the ``sql`` folder next to each job, query the source tables by name, and
serve as an independent check of the Spark code. ``${name}`` includes another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return all statement names. A statement named after a job reproduces that job's full output."""
    return set(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_statement(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
