"""SQL statements (DuckDB dialect) stating what several jobs return, over the same tables.

Each ``<job>.sql`` file reads the tables as views named after them and is used to
check the Spark job of the same name.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_path(name: str) -> str:
    return os.path.join(_HERE, f"{name}.sql")


def load_sql(name: str) -> str:
    with open(sql_path(name), encoding="utf-8") as fh:
        return fh.read()
