"""Test that subtree totals and ancestor counts handle branched cycles and scale to deep chains."""

import random
from decimal import Decimal

import pytest

from branchwise import Downlines, Rollup, assign_generations, assign_toplines
from branchwise.errors import RosterError
from branchwise.jobs import JOBS
from branchwise.sources.schemas import LINK_FIELDS
from branchwise.statements import load_job_sql
from tests.support import (
    assert_matches_sql,
    collect_by_id,
    check_concurrently,
    make_df,
    write_tables,
)

TREE_JOBS = (
    "group_volume",
    "leg_balance",
    "tree_interval_index",
    "sponsor_compression",
    "sponsor_cycles",
    "orphan_branches",
)


def make_account_row(row_id, campaign, account_id, sponsor, status="Z2", qv=1):
    return (
        row_id,
        campaign,
        account_id,
        sponsor,
        account_id,
        None,
        None,
        status,
        Decimal(qv),
    )


def test_random_cycles_with_deep_branches_match_reference_sql(spark, tmp_path):
    rng, rows = random.Random(3), []
    for campaign, cycle_length in enumerate([0, 1, 2, 3, 7, 40]):
        ids = rng.sample(range(1000, 9999), 130)
        for index, account_id in enumerate(ids):
            if index < cycle_length:
                sponsor = ids[(index + 1) % cycle_length]
            elif index:
                sponsor = ids[index - 1 if rng.random() < 0.8 else rng.randrange(index)]
            else:
                sponsor = 777
            status = rng.choice(["Z1", "Z2"])
            qv = rng.randrange(-5, 50)
            rows.append(
                make_account_row(len(rows), campaign, account_id, sponsor, status, qv)
            )
    data_dir = write_tables(tmp_path, accounts=rows)

    def check_job(job):
        assert_matches_sql(JOBS[job](spark, data_dir), data_dir, load_job_sql(job))

    check_concurrently(check_job, *TREE_JOBS)


def test_tree_jobs_handle_chain_of_12000_levels(spark, tmp_path):
    levels = {1000 + level: level for level in range(1, 12_001)}
    data_dir = write_tables(
        tmp_path, accounts=[make_account_row(n, 1, n, n - 1) for n in levels]
    )
    expected = {
        "group_volume": (
            "group_depth",
            {n: 12_001 - level for n, level in levels.items()},
        ),
        "leg_balance": ("best_leg_size", {n: 13_000 - n for n in levels if n < 13_000}),
        "tree_interval_index": ("position", levels),
        "sponsor_compression": (
            "qualified_above",
            {n: level - 1 for n, level in levels.items()},
        ),
        "sponsor_cycles": ("cycle_id", {}),
        "orphan_branches": ("chain_length", levels),
    }

    def check_job(job):
        column, expected_by_id = expected[job]
        assert collect_by_id(JOBS[job](spark, data_dir), column) == expected_by_id

    check_concurrently(check_job, *TREE_JOBS)


@pytest.mark.parametrize("extra", [(1, 601, 600), (1, None, 600), (None, 602, 600)])
@pytest.mark.parametrize(
    "operator",
    [
        assign_toplines,
        assign_generations,
        Rollup,
        lambda df: Downlines(df, df.select("id")),
    ],
)
def test_rejects_null_and_duplicate_keys_without_row_id(spark, operator, extra):
    with pytest.raises(RosterError, match=f"campaign {extra[0]} and id {extra[1]}"):
        operator(make_df(spark, LINK_FIELDS, [(1, 600, None), (1, 601, 600), extra]))
