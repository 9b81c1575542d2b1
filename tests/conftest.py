from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from fogtrail.scaling.limits import SETTING_PREFIX, Limits
from fogtrail.session import build_session
from tests import samples
from tests.expected import Expected

# Limit overrides that let small test inputs exercise each code path used for large inputs.
LAYOUTS = {
    "whole": {},
    "split": {"whole_rows": 8, "block_events": 2, "fan_in": 3, "tile_rows": 2},
    "joined": {
        "whole_rows": 8,
        "block_events": 3,
        "tile_rows": 8,
        "broadcast_bytes": 0,
    },
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[2,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.fogtrail.store_buckets": "2",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def limits(spark):
    """Return a context manager that temporarily overrides size limits."""

    @contextmanager
    def override_limits(**overrides):
        original_conf = {
            SETTING_PREFIX + name: str(getattr(Limits.of(spark), name))
            for name in overrides
        }
        for name, value in overrides.items():
            spark.conf.set(SETTING_PREFIX + name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_limits


@pytest.fixture(params=LAYOUTS)
def layout(request, limits):
    with limits(**LAYOUTS[request.param]):
        yield request.param


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-tables")
    samples.write_tables(data_dir, samples.make_edge_case_tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def expected(odd_dir) -> Expected:
    return Expected(odd_dir)


@pytest.fixture
def split_gateway(limits):
    """Set limits so that only the longest sequence in the edge-case tables is split."""
    with limits(whole_rows=150, block_events=16):
        yield
