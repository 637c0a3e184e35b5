"""Plain SQL statements of what several queries return, for checking the
Spark jobs against an independent engine (the statements run in DuckDB over
views named after the tables).  One ``.sql`` file per query, kept in
``ordersync/operators/sql``."""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    folder = resources.files("ordersync.operators") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
