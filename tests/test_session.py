from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from strata import scratch, session
from strata.queries.quality import bronze_volumetry
from strata.sources.dataset import read_table


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df, n_rows = scratch.materialize_with_count(spark.range(5))
    assert n_rows == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    shared_dir = Path(scratch.get_shared_dir(spark))
    unscoped_df = scratch.materialized(spark.range(2))
    paths_before = set(shared_dir.iterdir())
    with scratch.scratch_scope(spark):
        [scoped_df] = session.run_concurrently(
            spark, [lambda: scratch.materialized(spark.range(3))]
        )
        assert scoped_df.count() == 3
    assert set(shared_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(unconfigured_spark)


def test_defaults_do_not_override_explicit_session_settings(spark, settings):
    with settings({"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert (
            session.apply_default_settings(spark).conf.get(
                "spark.sql.variant.allowDuplicateKeys"
            )
            == "false"
        )


def test_read_table_preserves_session_conf_and_registered_query_applies_defaults(
    spark, data_root
):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    read_table(new_session, f"{data_root}/sf0.001", "users_raw")
    assert new_session.conf.getAll == conf_before
    bronze_volumetry(new_session, f"{data_root}/sf0.001")
    assert new_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_concurrent_step_uses_its_cached_dataframe(spark, capsys):
    def explain_cached_query():
        with scratch.persisted(
            spark.range(3).selectExpr("try_parse_json(string(id)) AS parsed")
        ) as cached_df:
            cached_df.where("parsed IS NOT NULL").explain()

    with scratch.persisted(spark.range(1)):
        session.run_concurrently(spark, [explain_cached_query])
    assert "InMemoryTableScan" in capsys.readouterr().out
