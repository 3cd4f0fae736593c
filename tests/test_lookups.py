"""Tests that point lookups match the full job's results and only process the relevant accounts."""

from datetime import timedelta

from branchwise.jobs import JOBS
from branchwise.operators.joins import adaptive_semi_join
from branchwise.sources.tables import PartitionedTable
from branchwise.statements import load_job_sql
from branchwise.streaming.run import StreamSource
from tests.meter import labelled, metered, metered_by_label
from tests.support import (
    assert_matches_sql,
    row_multiset,
    collect_by_id,
    check_concurrently,
    database,
    make_df,
    settings,
    write_tables,
)
from tests.tangle import EPOCH
from tests.test_streaming import write_landing_files

KEY_SCHEMA = "campaign bigint, id bigint"
PAGE_ROWS = 100
SMALL_PAGES = {"parquet.page.row.count.limit": str(PAGE_ROWS)}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Maps each job to its filter option and the result column that option filters on.
JOB_FILTERS = {
    "downline_depth_limit": ("request_ids", "request_id"),
    "downline_period_diff": ("request_ids", "request_id"),
    "upline_chain": ("request_ids", "request_id"),
    "sponsor_move_common_upline": ("account_ids", "id"),
}


def test_filtered_job_matches_subset_of_full_result(spark, tangled_dir):
    def check_job(job):
        option, column = JOB_FILTERS[job]
        ids_sql = f"SELECT DISTINCT {column} FROM ({load_job_sql(job)}) ORDER BY 1"
        filter_ids = [
            -1,
            *(value for (value,) in database(tangled_dir).sql(ids_sql).fetchall()[::3]),
        ]
        assert len(filter_ids) > 2
        expected_sql = (
            f"FROM ({load_job_sql(job)}) WHERE {column} IN {tuple(filter_ids)}"
        )
        assert_matches_sql(
            JOBS[job](spark, tangled_dir, **{option: filter_ids}),
            tangled_dir,
            expected_sql,
        )

    check_concurrently(check_job, *JOB_FILTERS)


def test_empty_filter_returns_no_rows(spark, tangled_dir):
    def check_job(job):
        assert JOBS[job](spark, tangled_dir, **{JOB_FILTERS[job][0]: []}).isEmpty()

    check_concurrently(check_job, *JOB_FILTERS)


def test_point_lookup_does_not_shuffle_unrelated_accounts(spark, tmp_path):
    tree_rows = [
        (n, campaign, n, n // 10 or None)
        for campaign in (1, 2)
        for n in range(1, 50_000)
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[*tree_rows, (10**6, 2, 43_210, 4399)],
        campaigns=[(1, 1), (2, 2)],
        report_requests=[(43_210, 4321, 2, -1, None), (7, 1, 2, -1, None)],
    )
    row_counts = {}

    def run_job(job):
        with labelled(spark, job):
            row_counts[job] = row_multiset(
                JOBS[job](spark, data_dir, **{JOB_FILTERS[job][0]: [43_210]})
            ).total()

    with settings(spark, NO_BROADCASTS), metered_by_label(spark) as metrics:
        check_concurrently(run_job, *JOB_FILTERS)
    assert row_counts == dict(zip(JOB_FILTERS, (10, 1, 4, 1), strict=True))
    assert all(0 < metrics[job].rows_shuffled < 1000 for job in JOB_FILTERS)


def test_semi_join_on_few_keys_prunes_pages_of_sorted_table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), KEY_SCHEMA, order=["id"])
    with settings(spark, SMALL_PAGES):
        table.replace(
            spark.range(200_000).selectExpr("id % 2 AS campaign", "id").repartition(5)
        )
    matching_keys = {(n % 2, n) for n in range(0, 200_000, 4001)}
    keys_df = make_df(spark, KEY_SCHEMA, [*matching_keys, (1, 2), (None, 4), (0, None)])
    with metered(spark) as metrics:
        actual = row_multiset(
            adaptive_semi_join(table.read(), keys_df, ["campaign", "id"])
        )
    assert actual == dict.fromkeys(matching_keys, 1)
    assert metrics.rows_read < 3 * len(matching_keys) * PAGE_ROWS


def test_sponsor_move_reads_few_pages_and_relabels_recruit_from_earlier_batch(
    spark, tmp_path
):
    tree_rows = [
        (n, 1, 1000 + n, 1000 + n // 10 if n > 9 else None) for n in range(1, 100_000)
    ]
    data_dir = write_tables(tmp_path / "in", accounts=tree_rows)
    options = {
        "output_dir": f"{tmp_path}/out",
        "feed": StreamSource(f"{tmp_path}/landing"),
    }

    def apply_sponsor_change(change_id, account_id, sponsor_id):
        change = (
            change_id,
            "U",
            1,
            account_id,
            sponsor_id,
            *[None] * 5,
            EPOCH + timedelta(change_id),
        )
        write_landing_files(tmp_path / "landing", change_id, [], [change])
        return JOBS["stream_topline_relabel"](spark, data_dir, **options)

    with settings(spark, SMALL_PAGES | NO_BROADCASTS):
        apply_sponsor_change(1, 500_000, 44_210)
        with metered_by_label(spark, only_batches=True) as metrics, labelled(
            spark, "move"
        ):
            labels_df = apply_sponsor_change(2, 5321, 1007)
    subset_df = labels_df.filter("id IN (5321, 44210, 44219, 500000, 5322)")
    assert collect_by_id(subset_df, "topline_id", "generation") == {
        5321: (1007, 2),
        44_210: (1007, 3),
        44_219: (1007, 3),
        500_000: (1007, 4),
        5322: (1004, 4),
    }
    assert 0 < metrics["move"].rows_read < len(tree_rows) / 50
