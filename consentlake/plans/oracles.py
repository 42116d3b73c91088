"""DuckDB statements that state what some queries return.

Each ``<query>.sql`` file beside the plans is written against the landed tables registered
as views under their own names. The test suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
