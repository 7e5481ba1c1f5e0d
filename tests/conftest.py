"""Shared fixtures: the SparkSession and the source and target directories used by the tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from carerota.session import build_session, temporary_settings
from carerota.sources import files
from tests.support import LARGE_DATA_SETTINGS, SourceFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Disable per-session class loaders, which would make every session recompile the same plans.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("carerota tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> SourceFolder:
    """Return a source folder whose tables are empty until the test adds rows."""
    return SourceFolder(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def stopped_before_publishing(monkeypatch):
    """Return a context manager that makes a job fail after writing its output but before committing it."""

    def raise_interrupted(spark, path):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def fail_before_commit():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "create_marker", raise_interrupted)
            yield

    return fail_before_commit
