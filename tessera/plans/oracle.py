"""Reference SQL for the queries, written for DuckDB over the raw tables
registered as views: one .sql file per query in ``sql/``, plus the SQL built
in ``throughput_sql`` for the throughput queries."""

from __future__ import annotations

from pathlib import Path

from tessera.plans import throughput_sql

SQL_DIR = Path(__file__).with_name("sql")


def sql(name: str) -> str:
    """The reference SQL of one query."""
    if name in throughput_sql.ORACLE_SQL:
        return throughput_sql.ORACLE_SQL[name]
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(throughput_sql.ORACLE_SQL)
    return out


ORACLE_SQL = all_sql()
