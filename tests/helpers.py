"""Comparison helpers: run equivalent SQL on DuckDB and compare result multisets with Spark's.

NULL differs from NaN, and whole numbers differ from floating-point ones.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pyarrow as pa

TABLES = ("site_runs", "image_rows", "file_times", "image_csv", "csv_archives")


def duck(tables_dir: str, sql: str, tables=TABLES) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table()


def duck_frames(sql: str, **frames) -> pa.Table:
    """Run SQL over pandas frames, whose missing numbers become NULL."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, frame in frames.items():
        con.register(name, pa.Table.from_pandas(frame))
    return con.execute(sql).to_arrow_table()


def _cell(v):
    if isinstance(v, float):
        return ("double", "NaN" if math.isnan(v) else round(v, 6) + 0.0)
    if isinstance(v, Decimal) and v == v.to_integral_value():
        return int(v)  # DuckDB sums whole numbers as 128-bit ones
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows(frame) -> list[tuple]:
    """The sorted rows of an Arrow table or a Spark frame."""
    table = frame if isinstance(frame, pa.Table) else frame.toArrow()
    cells = [[_cell(v) for v in column.to_pylist()] for column in table.columns]
    return sorted(zip(*cells), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected: pa.Table) -> None:
    assert spark_df.columns == expected.column_names
    a, b = rows(spark_df), rows(expected)
    assert len(a) == len(b)
    assert a == b
