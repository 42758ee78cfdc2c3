"""Reference SQL definitions for jobs with exact results.

A job `name` is defined by `sql/<name>.sql` next to its module. The files are DuckDB SQL over the input
tables, written for clarity rather than speed, and the tests compare each job with its definition.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "sql" / "conformed_inputs.sql"


def load_sql_definition(job: Callable) -> str | None:
    """Return the job's SQL definition as one self-contained statement, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
