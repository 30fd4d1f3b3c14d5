"""SQL statements kept beside the operators as independent statements of their results.

Each ``<name>.sql`` file beside an operator module computes what the job of
the same name returns, written directly against the eleven tables in DuckDB's
dialect.  The test suite runs them and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE.glob("*/*.sql"))}


def load_sql(name: str) -> str:
    return _files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {name: p.read_text() for name, p in _files().items()}
