"""Test that a roster bucketed by id is matched across campaigns without a shuffle."""

import re

import pytest

from branchwise.errors import SchemaError
from branchwise.plans.periods.history import stored_campaign_match
from branchwise.sources.buckets import BucketedRoster
from branchwise.sources.catalog import drop_if_exists
from branchwise.statements import load_job_sql
from tests.support import (
    assert_matches_sql,
    changed_folders,
    data_files,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def history_dir(spark, tangled_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("history"))
    campaigns = [201825, 201826]
    stored_campaign_match(
        spark, tangled_dir, output_dir=output_dir, campaigns=campaigns, buckets=4
    )
    return output_dir


def test_incremental_load_matches_previous_campaign_without_shuffle(
    spark, tangled_dir, history_dir
):
    files_before = data_files(history_dir)
    for _ in range(2):
        result_df = stored_campaign_match(
            spark, tangled_dir, output_dir=history_dir, campaigns=201901
        )
    assert changed_folders(files_before, data_files(history_dir)) == {
        "bucketed_roster/campaign=201901"
    }
    plan = get_physical_plan(result_df)
    assert not re.search(r"\) Exchange", plan) and plan.count("Bucketed: true") == 1
    assert re.search("PartitionFilters: .*201901.*201826", plan)
    expected_sql = f"FROM ({load_job_sql('campaign_match')}) WHERE campaign = 201901"
    assert_matches_sql(result_df, tangled_dir, expected_sql)


def test_reregistered_table_keeps_bucket_count_and_prunes_buckets(spark, history_dir):
    path = f"{history_dir}/bucketed_roster"
    assert drop_if_exists(spark, BucketedRoster(spark, path).name)
    history_df = (
        BucketedRoster(spark, path).read().filter("id = 1002 AND campaign < 201900")
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        history_df.groupBy("id").count()
    )
    assert history_df.count() == 2
    with pytest.raises(SchemaError, match="4 buckets, not 8"):
        BucketedRoster(spark, path, buckets=8)
