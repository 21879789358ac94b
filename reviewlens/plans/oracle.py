"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each ``sql/<job>.sql`` file states what a job returns as plain SQL over the
tables registered as views under their own names; the shared typed-review
derivations (typed reviews, dump records, category blocks) live in their own
files and are spliced in where a query names them in braces. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("reviewlens.plans") / "sql"
# Shared CTE lists that a query file can splice in by name.
_PRELUDES = ("typed_reviews", "dump_records", "category_blocks")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in _SQL_DIR.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _PRELUDES)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    return splice((_SQL_DIR / f"{name}.sql").read_text())


def splice(text: str) -> str:
    """Replace each ``{prelude}`` marker in ``text`` with that shared CTE list."""
    for prelude in _PRELUDES:
        marker = "{" + prelude + "}"
        if marker in text:
            text = text.replace(marker, (_SQL_DIR / f"{prelude}.sql").read_text().strip())
    return text
