"""SQL statements of what the table jobs return, one file per job, as plain SQL over tables
named ``movies``, ``reviews``, ``review_totals``, ``movie_lines`` and
``review_lines``. The statements state what each job returns, so the jobs can
be checked against an independent SQL engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Names of every stored statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
