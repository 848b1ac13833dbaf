import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from ordermart.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="ordermart-test-")
    session = build_session(
        master="local[4]",
        app_name="ordermart-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints, "spark.sql.warehouse.dir": checkpoints + "/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for name in ("customers", "products", "store_orders", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def tables(spark, sf001):
    from ordermart.sources.tables import load_tables

    return load_tables(spark, sf001)
