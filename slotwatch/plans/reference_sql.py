"""Plain-SQL statements of what the queries return, for checking them.

Each ``sql/<name>.sql`` file is one SELECT in DuckDB's dialect over the raw
tables (``free_slots``, ``centers``, ``portal_pages``) or over other files,
named on its first ``-- uses:`` line. ``statement(name)`` inlines those as
common table expressions, so every statement runs on its own.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
            break
    return uses, text


def _order(name: str, seen: dict[str, None]) -> None:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    seen.setdefault(name, None)


def statement(name: str) -> str:
    """A self-contained statement for ``name`` with its dependencies inlined."""
    order: dict[str, None] = {}
    _order(name, order)
    deps = [n for n in order if n != name]
    body = _read(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def names() -> list[str]:
    """Every statement that has a file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
