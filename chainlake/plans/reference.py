"""Reference SQL: DuckDB statements that state what a job returns, as tests of it.

``silver_models.sql`` defines the silver models over the raw tables as common table
expressions; each ``<job>.sql`` beside it is a statement over those models.  The
statements are written independently of the Spark code (DuckDB parses the JSON and
casts the hex) so that a match checks both.
"""

from __future__ import annotations

from importlib import resources

SQL_DIR = "sql"
BASE = "silver_models"


def _read(name: str) -> str:
    return resources.files("chainlake.plans").joinpath(SQL_DIR, f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a reference statement."""
    folder = resources.files("chainlake.plans").joinpath(SQL_DIR)
    return sorted(
        p.name[:-4] for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != BASE
    )


def _uses(text: str) -> list[str]:
    """Statements a statement reads as named results, from its ``-- uses:`` line."""
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def reference_sql(name: str) -> str:
    """One DuckDB statement for job ``name`` over views named after the raw tables.

    A statement that reads other jobs' results names them on a ``-- uses:`` line;
    they are added as common table expressions under their job names.
    """
    order: list[str] = []

    def visit(dep: str) -> None:
        for inner in _uses(_read(dep)):
            visit(inner)
        if dep not in order:
            order.append(dep)

    text = _read(name)
    for dep in _uses(text):
        visit(dep)
    extra = "".join(f",\n{dep} AS (\n{_read(dep)}\n)" for dep in order)
    return f"{_read(BASE)}{extra}\nSELECT * FROM (\n{text}\n) AS result"
