import os
import tempfile

import duckdb
import pytest

from panelkit.session import build_session

SOURCE_TABLES = [
    "chart_entries", "track_catalog", "track_lookups", "artist_lookups", "weather_stations",
    "weather_readings", "indicator_values", "landing_files", "load_manifest",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "panelkit-tests", 8, extra={
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="panelkit-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="panelkit-test-")
