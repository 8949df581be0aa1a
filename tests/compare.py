"""Order-insensitive comparison of Spark results with expected rows or DuckDB SQL."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from stemflow.sources.raw import SCHEMAS


def duckdb_for(folder: str):
    import duckdb
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if isinstance(x, (int, float, str, date, datetime))
                  else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Order-insensitive multiset comparison with rounded floats."""
    got = rows_of(spark_df)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_same_columns(spark_df, result):
    """Columns agree with a DuckDB result's in name, order and kind of value."""
    def kind(told: str) -> str:
        told = told.upper()
        if told.startswith(("DECIMAL", "TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT", "DOUBLE", "FLOAT", "INT",
                            "NUMBER")):
            return "number"
        return {"VARCHAR": "string", "BOOL": "boolean", "DATETIME": "timestamp", "TIMESTAMP_NTZ": "timestamp"}.get(
            told, told.split("(")[0].split("<")[0].lower())

    want = [(d[0], kind(str(d[1]))) for d in result.description]
    assert [(name, kind(told)) for name, told in spark_df.dtypes] == want


def sorted_rows(rows) -> list[tuple]:
    """Expected rows in the order ``rows_of`` produces."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
