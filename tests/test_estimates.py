"""Test approximate aggregations and sampling against exact results."""

import math
import random
from decimal import Decimal

import pytest

from branchwise.plans.estimates import sketches
from branchwise.plans.estimates.samples import branch_sample
from branchwise.statements import prepend_view_ctes
from tests.support import row_multiset, collect_by_id, database, write_tables


def run_exact_query(data_dir, query):
    return database(data_dir).execute(prepend_view_ctes(query)).fetchall()


@pytest.fixture(scope="module", params=["tangled", "large", "empty"])
def data_dir(request, tangled_dir, tmp_path_factory):
    """Provide an edge-case dataset, one too large for sketches to be exact, and an empty one."""
    if request.param == "tangled":
        return tangled_dir
    rng = random.Random(6)
    row_count = 60_000 if request.param == "large" else 0
    accounts = [
        {
            "row_id": n,
            "campaign": 1 + n % 2,
            "id": 1000 + n // 2,
            "sponsor_id": 999 + int(n // 2 * rng.random() ** 6),
            "qv": Decimal(rng.randrange(-1000, 10**6)) / 100,
        }
        for n in range(row_count)
    ]
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        accounts=accounts,
        account_orders=[
            (n, rng.randrange(40_000), 1 + n % 3) for n in range(row_count)
        ],
        campaigns=[(1, 1), (2, 26), (3, 27)],
    )


def test_active_accounts(spark, data_dir, tmp_path):
    estimates = sketches.approx_active_accounts(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    query = "SELECT campaign, campaign_id, account_key, order_count FROM key_activity"
    activity = run_exact_query(data_dir, query)
    ordinals = {campaign: ordinal for campaign, ordinal, *_ in activity}
    assert sorted(row.campaign for row in estimates) == sorted(ordinals)
    for row in estimates:
        order_counts = [
            count for campaign, *_, count in activity if campaign == row.campaign
        ]
        trailing_year_keys = {
            key
            for _, ordinal, key, _ in activity
            if 0 <= ordinals[row.campaign] - ordinal <= 25
        }
        assert row.order_count == sum(order_counts)
        assert row.active_accounts == pytest.approx(len(order_counts), rel=0.03)
        assert row.year_active_accounts == pytest.approx(
            len(trailing_year_keys), rel=0.03
        )
    all_time_estimate = sketches.estimate_active_accounts(
        spark, str(tmp_path), (0, 999999)
    )
    assert all_time_estimate == pytest.approx(
        len({key for _, _, key, _ in activity}), rel=0.03
    )


def test_active_accounts_ignore_duplicates_and_row_order(spark, tmp_path):
    orders = [(n, n, 1) for n in range(30_000)]
    unique_dir = write_tables(
        tmp_path / "once", account_orders=orders, campaigns=[(1, 1)]
    )
    duplicated_dir = write_tables(
        tmp_path / "twice", account_orders=orders[::-1] * 2, campaigns=[(1, 1)]
    )
    estimates = [
        row_multiset(sketches.approx_active_accounts(spark, path))
        for path in (unique_dir, duplicated_dir)
    ]
    assert estimates[0] == estimates[1]


def test_volume_quantiles(spark, data_dir):
    query = """
        SELECT campaign, badge_title, list(qv ORDER BY qv)
        FROM current_accounts WHERE qv IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    estimates = sketches.approx_volume_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for campaign, badge, count, *quantiles in estimates:
        volumes = groups[campaign, badge]
        assert count == len(volumes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.003) * count)
            max_rank = math.ceil((probability + 0.003) * count)
            assert estimate in volumes[max(min_rank - 1, 0) : max_rank]


def test_heavy_sponsors(spark, data_dir):
    query = "SELECT sponsor_id, count(*) FROM accounts WHERE sponsor_id IS NOT NULL GROUP BY ALL"
    counts = dict(run_exact_query(data_dir, query))
    total = sum(counts.values())
    estimates = sketches.approx_heavy_sponsors(spark, data_dir).collect()
    heavy_hitters = {row.sponsor_id: row for row in estimates}
    assert {
        sponsor for sponsor, count in counts.items() if count >= 0.01 * total
    } <= heavy_hitters.keys()
    for sponsor, row in heavy_hitters.items():
        assert counts[sponsor] >= 0.005 * total and row.total_rows == total
        assert row.estimated_rows == pytest.approx(counts[sponsor], abs=0.001 * total)


def test_downline_reach(spark, data_dir):
    query = """
        SELECT member_id, count(DISTINCT campaign), count(DISTINCT id)
        FROM chain_members WHERE distance > 0 GROUP BY member_id
    """
    assert collect_by_id(
        sketches.approx_downline_reach(spark, data_dir), "campaign_count", "reach"
    ) == {
        root: (campaign_count, pytest.approx(reach, rel=0.03))
        for root, campaign_count, reach in run_exact_query(data_dir, query)
    }


def test_sample_keeps_whole_branches_and_is_deterministic_per_seed(spark, medium_dir):
    query = "SELECT campaign, id, sponsor_id, topline_id FROM labelled_accounts"
    labelled_rows = run_exact_query(medium_dir, f"{query} WHERE topline_id IS NOT NULL")
    branch_count = len({row[-1] for row in labelled_rows})
    sample = row_multiset(branch_sample(spark, medium_dir))
    sampled_toplines = {row[-1] for row in sample}
    assert sample == {row: 1 for row in labelled_rows if row[-1] in sampled_toplines}
    assert len(sampled_toplines) == pytest.approx(
        0.1 * branch_count, abs=math.sqrt(branch_count)
    )
    assert row_multiset(branch_sample(spark, medium_dir)) == sample
    assert row_multiset(branch_sample(spark, medium_dir, seed=1)) != sample
