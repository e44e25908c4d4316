"""Specification SQL, one ``<query>.sql`` file beside each operator module.

Each file states in plain DuckDB SQL, over views named after the tables,
what a query returns at the default clock (2026-11-26 12:00 UTC).  Tests
compare the Spark operators with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    """Query name -> SQL text for every specification SQL file in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.glob("*/*.sql"))}


NESTED_RESULTS = frozenset({"budget_violations", "history_summary", "otel_points"})
"""Queries whose results hold arrays, structs or maps."""


def sql(name: str) -> str:
    return all_sql()[name]


def flat_sql() -> dict[str, str]:
    """Specification SQL of the queries whose results are flat columns only."""
    return {k: v for k, v in all_sql().items() if k not in NESTED_RESULTS}
