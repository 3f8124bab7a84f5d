"""DuckDB over the same Parquet tables, registered as views under their names."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "topic_messages",
    "publish_requests",
    "app_users",
    "user_changes",
    "list_pushes",
    "topic_specs",
    "offset_commits",
    "partition_controls",
]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[dict]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]
