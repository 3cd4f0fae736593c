"""Test the CLI and the Spark session helpers shared by all jobs."""

from contextlib import ExitStack
from decimal import Decimal
from functools import wraps
from types import SimpleNamespace

import pytest

from branchwise.cli import main
from branchwise.errors import SetupError
from branchwise.jobs import JOBS
from branchwise.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    Workspace,
    new_scratch_path,
    get_checkpoint_dir,
)
from branchwise.session import run_concurrently
from branchwise.streaming.run import StreamSource
from branchwise.streaming.volumes import UPLINE_CREDIT
from tests.support import row_multiset, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("branchwise.cli.build_session", lambda: spark)


def test_runs_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        campaigns=[(201826, 52), (201901, 53)],
        report_requests=[(1, 600, 201901)],
    )
    main(
        [
            "campaign_shift",
            data_dir,
            "--offset",
            "-1",
            "--strict",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out"), "shifted_campaign") == {
        (201826,): 1
    }


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("topline_assign --campaigns 1 2", {"campaigns": [1, 2]}),
        ("override_payout --rates 0.1", {"rates": [Decimal("0.1")]}),
        ("hierarchical_sales --campaign-range 1 9", {"campaign_range": [1, 9]}),
        (
            "stream_newcomers --landing-dir inbox",
            {"feed": StreamSource(landing_dir="inbox")},
        ),
    ],
)
def test_passes_typed_options_to_job(spark, monkeypatch, command, options):
    job_name, *flags = command.split()
    received = {}

    @wraps(JOBS[job_name])
    def fake_job(_spark, _data_dir, **kwargs):
        received.update(kwargs)
        return spark.range(0)

    monkeypatch.setitem(JOBS, job_name, fake_job)
    main([job_name, "data", *flags])
    assert received == options


def test_reads_stream_table_by_job_name(spark, tmp_path):
    credit_df = spark.sql("SELECT 201901 AS campaign, 600 AS id, 3 AS own_orders")
    UPLINE_CREDIT.journal(spark, str(tmp_path)).add(credit_df, 0)
    main(
        [
            "read_stream_table",
            "stream_upline_credit",
            str(tmp_path),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out"), "id", "own_orders") == {
        (600, 3): 1
    }


def test_overlapping_workspaces_restore_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as stack:
        with Workspace(spark):
            stack.enter_context(Workspace(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_scratch_and_checkpoint_paths_are_under_shared_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        f"{get_checkpoint_dir(spark)}/trial-"
    )
    assert spark.sparkContext.getCheckpointDir().startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
