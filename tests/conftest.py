import os
import tempfile

import duckdb
import pytest

from staylens.session import local_session

SOURCE_TABLES = ["listings_raw", "reviews_raw", "str_reg_raw", "str_reg_earlier", "lang_samples",
                 "sentiment_lexicon"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=work)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Plans that a test looks at must not read what an earlier test has persisted."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(source_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_matches_sql(df, source_dir: str, sql: str) -> None:
    cols, expected = sql_rows(source_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
