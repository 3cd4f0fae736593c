"""Test audit and branch report jobs against hand-computed results for a small organisation.

In 201901, 600 sponsors 601, who sponsors 602, and 700 is an orphan. 602 and 700 share sales key 3.
Key 1 belongs to account 601 in 201826 and to 600 in 201901. Campaign 201902 was cancelled.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from branchwise.jobs import JOBS
from tests.support import row_multiset, write_tables

OLD = 201826
NEW = 201901
CANCELLED = 201902
LATER = 201903


def utc_timestamp(day, hour=12):
    return datetime(2019, 1, day, hour, tzinfo=timezone.utc)


TABLES = {
    "campaigns": [
        (OLD, 1, date(2018, 12, 18), date(2018, 12, 31)),
        (NEW, 2, date(2019, 1, 1), date(2019, 1, 14)),
        (LATER, 4, date(2019, 1, 29), date(2019, 2, 11)),
    ],
    "accounts": [
        (1, OLD, 601, None, 1, "Bo", None, "Z2", None),
        (2, NEW, 600, 21, 1, "Al", "Guide", "Z2", Decimal(10)),
        (3, NEW, 601, 700, 2, "Bo", None, "Z2", Decimal(99)),
        (4, NEW, 601, 600, 2, "Bo", None, "Z2", Decimal(15)),
        (5, NEW, 602, 601, 3, "Cy", None, "Z2", Decimal(15)),
        (6, NEW, 700, 999, 3, "Di", None, "Z2", Decimal(5)),
    ],
    "official_accounts": [
        (1, NEW, 600, 21),
        (2, NEW, 602, 600),
        (3, NEW, 700, 999),
        (4, NEW, 800, None),
    ],
    "campaign_sales": [
        (1, OLD, Decimal(1)),
        (1, NEW, Decimal(2)),
        (1, NEW, Decimal(2)),
        (1, CANCELLED, Decimal(50)),
        (1, LATER, Decimal(8)),
        (3, NEW, None),
    ],
    "account_orders": [
        (1, 1, OLD, "web", Decimal(1), utc_timestamp(1, hour=0), utc_timestamp(2)),
        (2, 3, NEW, "web", Decimal(1), utc_timestamp(14, hour=23), utc_timestamp(15)),
        (3, 2, CANCELLED, "web", Decimal(1), utc_timestamp(20), utc_timestamp(20)),
    ],
    "account_changes": [
        {
            "change_id": change_id,
            "changed_at": utc_timestamp(1),
            "campaign": NEW,
            **change,
        }
        for change_id, change in enumerate(
            [
                {"op": "U", "id": 601, "sponsor_id": None},
                {"op": "D", "id": 700},
                {"op": "I", "id": 603, "sponsor_id": 600},
            ]
        )
    ],
    "report_requests": [
        (n, 600, NEW, 0, limit) for n, limit in enumerate([0, 1, 2, None])
    ],
}

EXPECTED = {
    "downline_depth_limit": [
        *((request_id, 600, 1, 21, 10) for request_id in (1, 2, 3)),
        *((request_id, 601, 2, 600, 15) for request_id in (2, 3)),
        (3, 602, 3, 601, 15),
    ],
    "downline_level_sales": [
        *((request_id, 1, 1, 1, 4) for request_id in (1, 2, 3)),
        *((request_id, 2, 1, 0, 0) for request_id in (2, 3)),
        (3, 3, 1, 1, 0),
    ],
    "account_identity_groups": [
        (600, 600, 2, 2),
        (601, 600, 2, 2),
        (602, 602, 2, 1),
        (700, 602, 2, 1),
    ],
    "calendar_audit": [
        (OLD, 1, False, True, 1, 0, 1, 1),
        (NEW, 2, True, False, 5, 4, 1, 3),
        (CANCELLED, None, False, False, 0, 0, 1, 1),
        (LATER, 4, False, False, 0, 0, 0, 1),
    ],
    "generation_compare": [(NEW, 1, 1, 1), (NEW, 3, 2, 1), (NEW, None, None, 1)],
    "generation_rollup": [
        ("badge", OLD, 1, None, 1, 0),
        ("badge", NEW, 1, "Guide", 1, 10),
        *(
            (grain, NEW, n, None, 1, 15)
            for grain in ("badge", "generation")
            for n in (2, 3)
        ),
        *((grain, NEW, None, None, 1, 5) for grain in ("badge", "generation")),
        ("generation", OLD, 1, None, 1, 0),
        ("generation", NEW, 1, None, 1, 10),
        ("campaign", OLD, None, None, 1, 0),
        ("campaign", NEW, None, None, 4, 45),
        ("total", None, None, None, 5, 45),
    ],
    "official_reconcile": [
        (NEW, 601, "only_working", 600, None),
        (NEW, 602, "sponsor_differs", 601, 600),
        (NEW, 800, "only_official", None, None),
    ],
    "order_campaign_assign": [
        (1, OLD, NEW, -1),
        (2, NEW, NEW, 0),
        (3, CANCELLED, None, None),
    ],
    "rolling_volume": [
        (1, OLD, 1, 1, 1),
        (1, NEW, 4, 5, 4),
        (1, LATER, 8, 12, 12),
        (3, NEW, 0, 0, 0),
    ],
    "sales_reconcile": [
        (NEW, 1, "several_sales", 1, 2, 10, 4),
        (NEW, 2, "no_sales", 1, 0, 15, 0),
        (NEW, 3, "shared_key", 2, 1, 20, 0),
        (CANCELLED, 1, "no_account", 0, 1, 0, 50),
        (LATER, 1, "no_account", 0, 1, 0, 8),
    ],
    "topline_change_impact": [
        (NEW, 601, "relabelled", 600, 2, 601, 1),
        (NEW, 602, "relabelled", 600, 3, 601, 2),
        (NEW, 603, "added", None, None, 600, 2),
        (NEW, 700, "removed", None, None, None, None),
    ],
    "topline_churn": [
        (OLD, 601, 1, 1, 1, 0),
        (NEW, 600, 3, 1, 1, 1),
        (NEW, None, 1, 1, 1, 0),
    ],
    "topline_top_sellers": [
        (NEW, 600, 1, 601, "Bo", 2, 15, 0.375),
        (NEW, 600, 2, 602, "Cy", 3, 15, 0.375),
        (NEW, 600, 3, 600, "Al", 1, 10, 0.25),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)

    def collect_job_rows(job):
        return row_multiset(JOBS[job](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(collect_job_rows, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == Counter(EXPECTED[job])
