import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from lendlake.session import ERASURE_SALT_SETTING, WEBHOOK_SECRET_SETTING, build_session
from lendlake.sources.lake import Lake
from lendlake.sources.store import StoredTable
from tests.support.expected import ExpectedResults
from tests.support.odd_rows import write_dirty_tables
from tests.support.rows import DEMO_ERASURE_SALT, DEMO_WEBHOOK_SECRET, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Optimising JIT compilation is not worth its overhead for thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            WEBHOOK_SECRET_SETTING: DEMO_WEBHOOK_SECRET,
            ERASURE_SALT_SETTING: DEMO_ERASURE_SALT,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def dirty_dir(spark, sample_data, tmp_path_factory):
    """Write the sample tables with optional values randomly nulled and edge-case rows added."""
    return write_dirty_tables(sample_data / "sf0.01", tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def expected(dirty_dir):
    return ExpectedResults(dirty_dir)


@pytest.fixture
def lake(spark, tmp_path, settings):
    """Create a lake with empty input tables and an output folder; tests add the rows they need."""
    # For a handful of rows, codegen takes longer than interpreting the expressions.
    settings(
        {
            "spark.sql.codegen.wholeStage": False,
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )
    write_tables(tmp_path / "input")
    return Lake(spark, tmp_path / "input", tmp_path / "output")


@pytest.fixture
def run(lake):
    """Return a helper that runs a job against ``lake`` and collects its rows as dictionaries."""

    def run_job(job, **kwargs):
        result_df = job(lake.spark, lake.input_dir, lake.output_dir, **kwargs)
        return result_df.toArrow().to_pylist()

    return run_job


@pytest.fixture
def stored(lake):
    """Return a helper that reads a stored table from ``lake`` as a list of dictionaries."""
    return lambda spec: lake.stored(spec).read().toArrow().to_pylist()


@pytest.fixture
def crash_before(monkeypatch):
    """Return a context manager that fails a job just before it commits to the given table."""

    @contextmanager
    def inject_commit_failure(spec):
        original_commit = StoredTable._commit

        def failing_commit(table, update_fn):
            if table.spec.name == spec.name:
                raise OSError("simulated stop")
            original_commit(table, update_fn)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(StoredTable, "_commit", failing_commit)
            yield

    return inject_commit_failure


@pytest.fixture
def settings(spark):
    """Yield a helper that overrides Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))
