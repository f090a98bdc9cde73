import math
import os
from pathlib import Path

import duckdb
import pytest

from cohortspark.session import build_session

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="cohortspark-tests")
    yield session
    session.stop()


def data_dir(sf: str = "sf0.01") -> str:
    return str(DATA / sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql, digits=6):
    """Spark result equals the SQL result as a multiset of rounded rows, same columns."""
    got = spark_df.collect()
    rel = con.sql(sql)
    assert list(spark_df.columns) == [c for c in rel.columns], (spark_df.columns, rel.columns)
    want = rel.fetchall()
    a, b = rows_of([tuple(r) for r in got], digits), rows_of(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
