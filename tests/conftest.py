from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

import pytest

from strata.session import build_session
from strata.sources.raw_zone import RawZone
from strata.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing", "tests.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "strata-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "2m",
            # Tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw zone"))


@pytest.fixture
def usage_of(spark):
    """Return a function that runs an action and reports its shuffle write bytes and rows, and task result bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def measure_usage(action) -> dict[str, int]:
        job_group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        stages = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        return {
            "shuffled": sum(stage.shuffleWriteBytes() for stage in stages),
            "rows_shuffled": sum(stage.shuffleWriteRecords() for stage in stages),
            "returned": sum(stage.resultSize() for stage in stages),
        }

    return measure_usage


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
