"""Tests for reruns, failure recovery and invalid input in jobs that write tables."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from branchwise.errors import RosterError, SchemaError, SponsorCycleError
from branchwise.jobs import JOBS
from branchwise.plans.audits.links import sponsor_change_check
from branchwise.plans.audits.rows import account_row_audit
from branchwise.plans.labelling.backfill import topline_backfill
from branchwise.plans.labelling.close import campaign_close
from branchwise.plans.labelling.toplines import (
    campaign_overwrite,
    generation_count,
    topline_assign,
)
from branchwise.sources.progress import ProgressTracker
from branchwise.statements import load_job_sql
from tests.support import (
    assert_matches_sql,
    row_multiset,
    changed_folders,
    check_concurrently,
    data_files,
    write_tables,
)


def fail_before_progress_marker(patch, failing_step):
    """Make a job fail after writing a step's output but before recording its progress marker."""
    original_record = ProgressTracker.record

    def record_or_fail(tracker, step, *args):
        if step == failing_step:
            raise ConnectionError
        original_record(tracker, step, *args)

    patch.setattr(ProgressTracker, "record", record_or_fail)


def test_rerunning_one_campaign_overwrites_only_its_partition(
    spark, tangled_dir, tmp_path
):
    def check_job(job):
        output_dir = f"{tmp_path}/{job}"
        JOBS[job](spark, tangled_dir, output_dir=output_dir, campaigns=[201826, 201901])
        files_before = data_files(output_dir)
        rerun_df = JOBS[job](
            spark, tangled_dir, output_dir=output_dir, campaigns=201901
        )
        assert_matches_sql(
            rerun_df, tangled_dir, f"FROM ({load_job_sql(job)}) WHERE campaign = 201901"
        )
        changed_partitions = changed_folders(files_before, data_files(output_dir))
        assert changed_partitions and all(
            name.endswith("campaign=201901") for name in changed_partitions
        )

    check_concurrently(
        check_job,
        "topline_assign",
        "generation_assign",
        "ancestor_closure",
        "override_payout",
    )


def test_labelling_all_campaigns_preserves_partitions_missing_from_input(
    spark, tmp_path
):
    for campaign in (1, 2):
        data_dir = write_tables(
            tmp_path / f"in{campaign}", accounts=[(1, campaign, 600, None)]
        )
        assert topline_assign(spark, data_dir, output_dir=str(tmp_path)).count() == 1
    assert spark.read.parquet(f"{tmp_path}/labelled_accounts").count() == 2


def test_member_table_is_fully_overwritten_on_each_run(spark, small_dir, tmp_path):
    def check_job(job):
        JOBS[job](spark, small_dir, output_dir=str(tmp_path), campaigns=201826)
        members_df = JOBS[job](
            spark, small_dir, output_dir=str(tmp_path), campaigns=201901
        )
        assert row_multiset(members_df, "campaign").keys() == {(201901,)}

    check_concurrently(check_job, "topline_members", "generation_members")


def test_jobs_are_idempotent(spark, tangled_dir, tmp_path):
    side_outputs = {
        "account_changes_merge": ["change_quarantine"],
        "account_export_load": ["export_quarantine", "raw_roster"],
        "insert_select": [],
        "update_where": [],
        "update_from": [],
        "roster_repair": [],
        "sponsor_history": [],
        "topline_sales_report": [],
    }

    def read_side_outputs(job):
        return [
            row_multiset(spark.read.parquet(f"{tmp_path}/{name}"))
            for name in side_outputs[job]
        ]

    def check_job(job):
        JOBS[job](spark, tangled_dir, output_dir=str(tmp_path))
        outputs_before = read_side_outputs(job)
        rerun_df = JOBS[job](spark, tangled_dir, output_dir=str(tmp_path))
        assert_matches_sql(rerun_df, tangled_dir, load_job_sql(job))
        assert all(outputs_before) and read_side_outputs(job) == outputs_before

    check_concurrently(check_job, *side_outputs)


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    accounts = [(1, 1, 600, None), (2, 2, 600, None)]
    change = {"change_id": 1, "op": "U", "campaign": 2, "id": 600, "sponsor_id": 21}
    merge = JOBS["account_changes_merge"]
    output_dir = f"{tmp_path}/out"
    merge(
        spark, write_tables(tmp_path / "old", accounts=accounts), output_dir=output_dir
    )
    files_before = data_files(f"{output_dir}/merged_roster")
    feed_dir = write_tables(tmp_path / "new", account_changes=[change])
    merged_rows = row_multiset(
        merge(spark, feed_dir, output_dir=output_dir),
        "campaign",
        "sponsor_id",
        "action",
    )
    assert merged_rows.keys() == {(1, None, "kept"), (2, 21, "updated")}
    assert changed_folders(files_before, data_files(f"{output_dir}/merged_roster")) == {
        "campaign=2"
    }


def test_export_load_overwrites_only_exported_campaigns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        campaigns=[(1, 1), (2, 2)],
        accounts=[(1, 1, 600, None), (2, 2, 601, None)],
        account_exports=[(7, "roster.txt", "2|602||||||")],
    )
    scan = partial(JOBS["campaign_scan"], spark, data_dir, output_dir=str(tmp_path))
    assert row_multiset(scan(campaign=2), "id") == {(601,): 1}
    JOBS["account_export_load"](spark, data_dir, output_dir=str(tmp_path))
    assert row_multiset(scan(campaign_range=(1, 2)), "row_id", "id") == {
        (1, 600): 1,
        (7, 602): 1,
    }


def test_labelling_writes_rejected_rows_and_cyclic_roots(spark, tmp_path):
    rows = [
        (1, 9, 600, None),
        (2, 9, 600, 7),
        (3, 9, 7, 600),
        (4, None, 601, 1),
        (5, 9, None, 1),
    ]
    topline_assign(
        spark, write_tables(tmp_path / "in", accounts=rows), output_dir=str(tmp_path)
    )
    rejected_rows = row_multiset(
        spark.read.parquet(f"{tmp_path}/set_aside_accounts"), "row_id", "reason"
    )
    assert sorted(rejected_rows) == [
        (1, "superseded"),
        (4, "null_key"),
        (5, "null_key"),
    ]
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/cyclic_roots"), "campaign", "id"
    ) == {(9, 600): 1}
    with pytest.raises(SponsorCycleError, match="600"):
        topline_assign(spark, f"{tmp_path}/in", strict=True)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("topline_assign", "accounts", "qv"),
        ("generation_assign", "official_accounts", "sponsor_id"),
        ("hierarchical_sales", "campaign_sales", "yyyycc"),
        ("campaign_close", "report_requests", "start_id"),
    ],
)
def test_missing_input_column_fails_before_any_write(
    spark, tmp_path, job, table, column
):
    data_dir = write_tables(tmp_path / "in", accounts=[(1, 201907, 600, None)])
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        JOBS[job](spark, data_dir, output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_overwrite_clears_partition_when_all_its_accounts_are_deleted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        accounts=[(1, 201906, 600, None), (2, 201907, 600, None)],
        account_changes=[{"change_id": 1, "op": "D", "campaign": 201907, "id": 600}],
    )
    output_dir = f"{tmp_path}/out"
    assert (
        campaign_overwrite(
            spark, data_dir, output_dir=output_dir, campaign=201906
        ).count()
        == 2
    )
    files_before = data_files(output_dir)
    stored_df = campaign_overwrite(
        spark, data_dir, output_dir=output_dir, campaign=201907
    )
    assert row_multiset(stored_df) == {(201906, 600, None, 600, 1): 1}
    assert changed_folders(files_before, data_files(output_dir)) == {
        "labels/campaign=201907"
    }


def test_failed_backfill_resumes_without_reprocessing_completed_campaigns(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, campaign, 600 + n, 599 + n if n else None)
        for campaign in (1, 2, 3)
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path / "in", accounts=rows)
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_progress_marker(patch, "2")
        topline_backfill(spark, data_dir, output_dir=output_dir, campaigns_per_step=2)

    topline_backfill(spark, data_dir, output_dir=output_dir)
    stored_df = spark.read.parquet(f"{output_dir}/backfilled_labels")
    assert row_multiset(stored_df, "campaign", "run_number") == {
        (1, 1): 3,
        (2, 2): 3,
        (3, 2): 3,
    }
    files_after_backfill = data_files(output_dir)
    topline_backfill(spark, data_dir, output_dir=output_dir)
    assert data_files(output_dir) == files_after_backfill


def test_campaign_close_retry_rewrites_only_incomplete_outputs(
    spark, small_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_progress_marker(patch, "topline_members")
        campaign_close(spark, small_dir, output_dir=str(tmp_path))
    files_after_failure = data_files(tmp_path)

    totals_df = campaign_close(spark, small_dir, output_dir=str(tmp_path))
    assert_matches_sql(totals_df, small_dir, load_job_sql("campaign_close"))
    changed_partitions = changed_folders(files_after_failure, data_files(tmp_path))
    assert changed_partitions == {"closed/topline_members/campaign=201907"}
    for (output_name,) in row_multiset(totals_df, "output_name"):
        expected_sql = f"SELECT * EXCLUDE (campaign) FROM ({load_job_sql(output_name)}) WHERE campaign = 201907"
        stored_df = spark.read.parquet(
            f"{tmp_path}/closed/{output_name}/campaign=201907"
        )
        assert_matches_sql(stored_df, small_dir, expected_sql)


def test_campaign_close_is_isolated_from_other_jobs_and_restores_lost_rows(
    spark, small_dir, tmp_path
):
    campaign_close(spark, small_dir, output_dir=str(tmp_path))
    files_after_close = data_files(tmp_path / "closed")
    for job in ("topline_members", "generation_members"):
        JOBS[job](spark, small_dir, output_dir=str(tmp_path), campaigns=201901)
    corrupted_partition = "campaign_newcomers/campaign=201907"
    spark.range(0).write.mode("overwrite").parquet(
        f"{tmp_path}/closed/{corrupted_partition}"
    )

    totals_df = campaign_close(spark, small_dir, output_dir=str(tmp_path))
    assert_matches_sql(totals_df, small_dir, load_job_sql("campaign_close"))
    assert changed_folders(files_after_close, data_files(tmp_path / "closed")) == {
        corrupted_partition
    }


@pytest.mark.parametrize(
    ("campaign", "generation", "count"), [(9, 2, 2), (9, 5, 0), (8, 1, 0)]
)
def test_counts_accounts_in_single_generation(
    spark, tmp_path, campaign, generation, count
):
    data_dir = write_tables(
        tmp_path, accounts=[(1, 9, 600, 1), (2, 9, 601, 600), (3, 9, 602, 600)]
    )
    actual_df = generation_count(
        spark, data_dir, campaign=campaign, generation=generation
    )
    assert row_multiset(actual_df) == {(campaign, generation, count): 1}


def test_invalid_sponsor_changes_are_quarantined(spark, tangled_dir, tmp_path):
    verdicts_df = sponsor_change_check(spark, tangled_dir, output_dir=str(tmp_path))
    invalid_df = verdicts_df.filter(
        F.col("verdict").isin("no_key", "self", "cycle", "unknown_sponsor")
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/rejected_changes"), *invalid_df.columns
    ) == row_multiset(invalid_df)


def test_strict_audit_passes_only_clean_rosters(spark, tangled_dir, tmp_path):
    clean_dir = write_tables(tmp_path, accounts=[(1, 9, 600, 9999)])
    assert account_row_audit(spark, clean_dir, strict=True).first().missing_sponsor == 1
    with pytest.raises(RosterError):
        account_row_audit(spark, tangled_dir, strict=True)
