import os

import duckdb
import pytest

from matchlab.session import build_session

FOOTBALL_TABLES = ["matches", "match_events", "players", "player_history", "team_aliases",
                   "api_payloads"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="matchlab-tests")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


def duck_for(base_dir: str):
    con = duckdb.connect()
    for t in FOOTBALL_TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
