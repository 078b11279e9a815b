"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside this module computes the job of that
name over views named after the landed tables; tests compare the
Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
