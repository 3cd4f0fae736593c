"""Test jobs against hand-computed results for small datasets.

The calendar spans a year boundary, and campaign 201902 was cancelled.
"""

from decimal import Decimal

import pytest

from branchwise.jobs import JOBS
from tests.support import row_multiset, collect_by_id, check_concurrently, write_tables
from tests.tangle import EPOCH

CALENDAR = [(201825, 1), (201826, 2), (201901, 3), (201903, 5)]


def accounts(*rows):
    """Build account records from ``(campaign, id, sponsor_id[, qv])`` tuples."""
    return [
        {
            "row_id": n,
            "campaign": campaign,
            "id": account_id,
            "sponsor_id": sponsor,
            "qv": Decimal(*qv),
        }
        for n, (campaign, account_id, sponsor, *qv) in enumerate(rows)
    ]


def collect_sorted_rows(df, *columns):
    return sorted(row_multiset(df, *columns).elements())


@pytest.fixture(scope="module")
def orders_dir(tmp_path_factory):
    """Write orders where key 1 skips 201826, key 2 starts in 201826, and order 2 is duplicated."""
    orders = [
        (1, 1, 201825, 10),
        (2, 1, 201825, 5),
        (2, 1, 201825, 5),
        (3, 1, 201901, 7),
        (4, 2, 201826, 20),
        (5, 3, 201902, 30),
        (6, 3, 201903, -4),
        (7, None, 201825, 99),
    ]
    rows = [(*order, "web", Decimal(qv), EPOCH, EPOCH) for *order, qv in orders]
    return write_tables(
        tmp_path_factory.mktemp("orders"), campaigns=CALENDAR, account_orders=rows
    )


def test_newcomers_are_counted_in_first_known_campaign(spark, orders_dir):
    result_df = JOBS["campaign_newcomers"](spark, orders_dir)
    expected = [(1, 201825, 2, 15), (2, 201826, 1, 20), (3, 201903, 1, -4)]
    assert (
        collect_sorted_rows(result_df, "account_key", "campaign", "order_count", "qv")
        == expected
    )


def test_inactives_exclude_cancelled_and_out_of_range_campaigns(spark, orders_dir):
    result_df = JOBS["campaign_inactives"](spark, orders_dir)
    assert collect_sorted_rows(result_df) == [
        (201826, 1, 201825, 2, 15),
        (201901, 2, 201826, 1, 20),
    ]


def test_returning_key_is_reactivated_and_counted_in_cohort_retention(
    spark, orders_dir
):
    assert collect_sorted_rows(JOBS["campaign_reactivations"](spark, orders_dir)) == [
        (1, 201901, 201825, 1, 1)
    ]
    cohort_df = JOBS["cohort_retention"](spark, orders_dir).filter(
        "cohort_campaign = 201825"
    )
    assert collect_sorted_rows(cohort_df, "periods_since", "retention") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (4, 0),
    ]


def test_reports_return_expected_rows_for_small_organisation(spark, tmp_path):
    """Check reports across two campaigns, starting from 600 > 601 > 602 > 603 and 600 > 604.

    In the second campaign, 602 moves under 700, 604 leaves and 605 joins.
    """
    # id -> (sponsor, badge, status, volume)
    before = {
        600: (21, "Mentor", "Z2", 100),
        601: (600, None, "Z1", 10),
        602: (601, "Guide", "Z2", 20),
        603: (602, None, "Z2", 30),
        604: (600, None, "Z2", 5),
        700: (None, None, "Z2", 50),
    }
    after = {
        account_id: row for account_id, row in before.items() if account_id != 604
    } | {
        601: (600, "Guide", "Z1", 10),
        602: (700, "Guide", "Z2", 20),
        605: (601, None, "Z2", 7),
    }
    rows = [
        (
            account_id,
            campaign,
            account_id,
            sponsor,
            account_id,
            None,
            badge,
            status,
            Decimal(qv),
        )
        for campaign, roster in ((201826, before), (201901, after))
        for account_id, (sponsor, badge, status, qv) in roster.items()
    ]
    requests = [(1, 603, 201826)]
    data_dir = write_tables(
        tmp_path, campaigns=CALENDAR, accounts=rows, report_requests=requests
    )
    # job -> (filter condition, selected columns, expected rows)
    expected = {
        "group_volume": (
            "campaign = 201826 AND id < 604",
            "id group_size group_depth group_qv",
            [(600, 5, 4, 165), (601, 3, 3, 60), (602, 2, 2, 50), (603, 1, 1, 30)],
        ),
        "level_volume": (
            "campaign = 201826",
            "id accounts_2 accounts_4 qv_2 qv_3 qv_4",
            [(600, 2, 1, 15, 20, 30), (601, 1, 0, 20, 30, 0), (602, 1, 0, 30, 0, 0)],
        ),
        "leg_balance": (
            "campaign = 201826",
            "id leg_count best_leg_id best_leg_size best_leg_qv other_legs_qv",
            [(600, 2, 601, 3, 60, 5), (601, 1, 602, 2, 50, 0), (602, 1, 603, 1, 30, 0)],
        ),
        "leader_unit_volume": (
            "campaign = 201826",
            "id parent_leader_id unit_size unit_qv",
            [(600, None, 3, 115), (602, 600, 2, 50)],
        ),
        "override_payout": (
            "campaign = 201826",
            "id contributors base_qv payout",
            [(600, 4, 65, Decimal("2.65")), (602, 1, 30, Decimal("1.50"))],
        ),
        "sponsor_compression": (
            "campaign = 201826 AND id IN (600, 602, 603)",
            "id compressed_sponsor_id distance qualified_above",
            [(600, None, None, 0), (602, 600, 2, 1), (603, 602, 1, 2)],
        ),
        "topline_summary": (
            "campaign = 201901",
            "topline_id account_count max_generation qv",
            [(600, 3, 3, 117), (700, 3, 3, 100)],
        ),
        "topline_growth": (
            "campaign = 201901",
            "topline_id qv_rank previous_qv year_ago_qv",
            [(600, 1, 165, None), (700, 2, 50, None)],
        ),
        "topline_flows": (
            "true",
            "from_topline_id to_topline_id account_count own_moves qv",
            [(600, 700, 2, 1, 50)],
        ),
        "recruit_counts": (
            "true",
            "campaign sponsor_id recruits first_qv",
            [(201901, 601, 1, 7)],
        ),
        "sponsor_history": (
            "id IN (602, 603)",
            "id spell_number sponsor_id campaign_count is_current",
            [(602, 1, 601, 1, False), (602, 2, 700, 1, True), (603, 1, 602, 2, True)],
        ),
        "badge_transitions": (
            "from_badge IS NULL",
            "movement to_badge account_count",
            [
                ("stayed", None, 2),
                ("stayed", "Guide", 1),
                ("joined", None, 1),
                ("left", None, 1),
            ],
        ),
        "sponsor_move_common_upline": (
            "true",
            "id old_sponsor_id new_sponsor_id common_id",
            [(602, 601, 700, None)],
        ),
        "upline_chain": (
            "distance > 0",
            "distance id ending",
            [(1, 602, None), (2, 601, None), (3, 600, "absent")],
        ),
    }

    def check_job(job):
        condition, columns, expected_rows = expected[job]
        result_df = JOBS[job](spark, data_dir).filter(condition)
        assert row_multiset(result_df, *columns.split()) == dict.fromkeys(
            expected_rows, 1
        )

    check_concurrently(check_job, *expected)


def test_campaign_match_crosses_year_boundary_but_not_calendar_gap(spark, tmp_path):
    rows = accounts(
        (201826, 600, 1, 10), (201901, 600, 21, 14), (201901, 601, 1), (201903, 600, 1)
    )
    result_df = JOBS["campaign_match"](
        spark, write_tables(tmp_path, campaigns=CALENDAR, accounts=rows)
    )
    columns = (
        "campaign",
        "id",
        "other_campaign",
        "matched",
        "other_sponsor_id",
        "qv_change",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        (201826, 600, 201825, False, None, None),
        (201901, 600, 201826, True, 1, 4),
        (201901, 601, 201826, False, None, None),
        (201903, 600, None, False, None, None),
    ]


def test_period_diff_reports_added_removed_and_moved_accounts_per_request(
    spark, tmp_path
):
    before = [
        (201826, *link) for link in {600: 1, 601: 600, 602: 601, 603: 600}.items()
    ]
    after = [(201901, *link) for link in {600: 1, 601: 600, 602: 600, 604: 602}.items()]
    requests = [
        (1, 600, 201901, -1, None),
        (2, 600, 201901, -1, None),
        (3, 600, 201901, -1, 2),
    ]
    data_dir = write_tables(
        tmp_path,
        campaigns=CALENDAR,
        accounts=accounts(*before, *after),
        report_requests=requests,
    )
    result_df = JOBS["downline_period_diff"](spark, data_dir)
    full_diff = [
        (602, "moved", 2, 3),
        (603, "only_other", None, 2),
        (604, "only_here", 3, None),
    ]
    assert collect_sorted_rows(
        result_df, "request_id", "id", "difference", "level", "other_level"
    ) == [
        *((request_id, *row) for request_id in (1, 2) for row in full_diff),
        (3, 602, "only_here", 2, None),
        (3, 603, "only_other", None, 2),
    ]


def test_roster_repair_follows_last_known_uplines_then_breaks_cycles(spark, tmp_path):
    before = {600: 21, 601: 600, 602: 601, 610: 611, 611: 610, 620: 705}
    after = {
        600: 21,
        700: 602,
        701: 610,
        702: 999,
        703: 703,
        704: 620,
        705: 704,
        706: 400,
    }
    links = [
        (campaign, *link)
        for campaign, roster in enumerate([before, after])
        for link in roster.items()
    ]
    repaired_df = JOBS["roster_repair"](
        spark, write_tables(tmp_path / "a", accounts=accounts(*links))
    )
    assert collect_by_id(
        repaired_df.filter("campaign = 1"), "sponsor_id", "action"
    ) == {
        600: (21, "kept"),
        700: (600, "reattached"),
        701: (None, "detached"),
        702: (None, "detached"),
        703: (None, "cycle_cut"),
        704: (None, "cycle_cut"),
        705: (704, "kept"),
        706: (400, "kept"),
    }
    repaired_rows = accounts(*row_multiset(repaired_df, "campaign", "id", "sponsor_id"))
    rerun_df = JOBS["roster_repair"](
        spark, write_tables(tmp_path / "b", accounts=repaired_rows)
    )
    assert row_multiset(rerun_df, "action").keys() == {("kept",)}
