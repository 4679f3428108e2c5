import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.errors import StreamingQueryException

from tests.builders import Inbox
from tidemill.operators.hot_keys import MIN_SLICE_ROWS_CONF
from tidemill.runtime import CHECKPOINT_DIR
from tidemill.session import SHUFFLE_PARTITIONS, build_session, overriding
from tidemill.sources.keyed_log import KeyedLog
from tidemill.sources.lake import Lake, LakeTable
from tidemill.streaming.flows import await_flows

pytest.register_assert_rewrite("tests.compare")
settings.register_profile(
    "spark", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            SHUFFLE_PARTITIONS: "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def sliced(spark):
    """Force `OrderedRows` to slice hot keys even on very small inputs."""
    with overriding(spark, {MIN_SLICE_ROWS_CONF: 1}):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that crashes a flow after its first batch commits to a table but before Spark checkpoints it."""

    def run_until_crash(table, start_flows):
        original_commit = LakeTable.commit
        original_append = KeyedLog.append

        def commit_then_crash(self, staged, *batches, **options):
            original_commit(self, staged, *batches, **options)
            if (
                self.path.endswith(f"/{table}")
                and staged.parts
                and self.version().number > 1
            ):
                raise RuntimeError("Crashed for the test.")

        def append_then_crash(self, rows):
            original_append(self, rows)
            if self.name == table:
                raise RuntimeError("Crashed for the test.")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crashed for the test"
        ):
            patch.setattr(LakeTable, "commit", commit_then_crash)
            patch.setattr(KeyedLog, "append", append_then_crash)
            await_flows(start_flows())

    return run_until_crash
