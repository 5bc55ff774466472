from __future__ import annotations

import os
from functools import cache

import pytest

from tapetalk import schemas
from tapetalk.session import build_session
from tests import awkward_tables
from tests.builders import frame
from tests.compare import open_tables
from tests.sessions import LARGE_INPUT_SETTINGS, session_with


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("tapetalk-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces the large-input code paths regardless of data size."""
    return session_with(spark, LARGE_INPUT_SETTINGS)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), keep_rows=False)


@pytest.fixture(scope="session")
def duck():
    """Return a factory that opens and caches one DuckDB connection per folder of tables."""
    return cache(open_tables)


@pytest.fixture(scope="session")
def watchlist(spark):
    entries = [
        ("AAPL", "Apple"),
        ("TSLA", "Tesla"),
        ("INTC", "Intel"),
        ("BRK-B", "Berkshire Hathaway"),
    ]
    return frame(
        spark,
        schemas.WATCHLIST,
        [(*entry, position) for position, entry in enumerate(entries)],
    )


@pytest.fixture(scope="session")
def lexicon(spark):
    """Return a sentiment lexicon with synthetic valence scores."""
    valences = {"good": 2.0, "great": 3.0, "love": 3.0, "bad": -2.5, "terrible": -2.0}
    modifiers = [("very", "degree", 0.293), ("not", "negation", 0.0)]
    entries = [(token, "word", valence) for token, valence in valences.items()]
    return frame(spark, schemas.LEXICON, entries + modifiers)
