"""Reference SQL, one file per query, stating in plain SQL what each job returns.

The files are written for DuckDB over the source tables registered as views
under their own names; the tests compare each job's output with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
