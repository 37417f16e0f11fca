"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, types as T
from pyspark.sql import functions as F

from marketspread.session import build_session



def data_dir(name: str) -> str:
    """A folder of test tables, from the folder named by TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketspread-test-ckpt-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    replace = [f"epoch_us({c}) AS {c}" for c, t in zip(rel.columns, rel.types) if "TIMESTAMP" in str(t)]
    if replace:
        rel = con.sql(f"SELECT * REPLACE ({', '.join(replace)}) FROM ({sql})")
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, key: list[str] | None = None, rel: float = 1e-9):
    """Compare two (columns, rows) results as multisets; doubles to a relative tolerance."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert [c.lower() for c in a_cols] == [c.lower() for c in e_cols], (a_cols, e_cols)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    idx = [a_cols.index(k) for k in key] if key else None

    def order(rows):
        if idx is None:
            exact = [i for i, v in enumerate(rows[0]) if not isinstance(v, float)] if rows else []
            return sorted(rows, key=lambda r: _sort_key([_norm(r[i]) for i in exact]))
        return sorted(rows, key=lambda r: _sort_key([_norm(r[i]) for i in idx]))

    for got, want in zip(order(a_rows), order(e_rows)):
        assert _close(list(got), list(want), rel), f"{got} != {want}"
