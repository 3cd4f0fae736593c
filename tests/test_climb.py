"""Test hierarchy traversal against brute force on random graphs, deep chains and long cycles."""

import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchwise import Rollup, assign_toplines
from branchwise.operators import climb
from branchwise.operators.chains import build_sponsor_chains, with_chain
from branchwise.operators.intervals import build_interval_index
from branchwise.operators.marks import with_flagged_ancestors
from branchwise.sources.schemas import LINK_FIELDS
from tests.support import row_multiset, collect_by_id, reference_chain, make_df, roster

_IDS = st.integers(495, 512)
_CAMPAIGNS = st.lists(
    st.dictionaries(_IDS, st.none() | _IDS, min_size=6), min_size=20, max_size=30
)


def make_chain_into_cycle(tail, cycle):
    """Return a sponsor map with random ids: a chain of ``tail`` accounts leading into a cycle."""
    ids = random.Random(1).sample(range(1000, 100_000), tail + cycle)
    return dict(zip(ids, [*ids[1:], ids[tail]]))


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(campaigns=_CAMPAIGNS)
def test_chains_of_random_campaigns_match_brute_force(spark, campaigns):
    links = [
        (n, *link) for n, sponsors in enumerate(campaigns) for link in sponsors.items()
    ]
    rows = with_chain(make_df(spark, LINK_FIELDS, links)).collect()
    assert len(rows) == len(links)
    for row in rows:
        sponsors = campaigns[row.campaign]
        chain = reference_chain(row.id, sponsors)
        stop_id = sponsors[chain[-1]]
        assert (row.chain, row.stop_id, row.cyclic) == (
            chain,
            stop_id,
            stop_id in chain,
        )


def test_deep_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    pin_and_measure = climb.pin_and_measure

    def record_call(*args):
        calls.append(args)
        return pin_and_measure(*args)

    monkeypatch.setattr(climb, "pin_and_measure", record_call)
    sponsors = {1000: None} | {account: account - 1 for account in range(1001, 6000)}
    labels = collect_by_id(
        assign_toplines(roster(spark, sponsors)), "topline_id", "generation"
    )
    assert labels == {account: (1000, account - 999) for account in sponsors}
    assert len(calls) <= 8


def test_long_chain_into_cycle_visits_each_account_once(spark):
    sponsors = make_chain_into_cycle(tail=150, cycle=211)
    chains = collect_by_id(with_chain(roster(spark, sponsors)), "chain")
    assert chains == {
        account: reference_chain(account, sponsors) for account in sponsors
    }


@pytest.mark.parametrize("limit", [None, 2])
def test_flagged_ancestors_have_correct_distances_in_cycle(spark, limit):
    sponsors = make_chain_into_cycle(tail=40, cycle=45)
    accounts_df = roster(spark, sponsors).withColumn("marked", F.col("id") % 7 == 0)
    for account, flagged in collect_by_id(
        with_flagged_ancestors(accounts_df, "marked", limit), "above"
    ).items():
        ancestors = list(enumerate(reference_chain(account, sponsors)))[1:]
        expected = [
            (ancestor, distance)
            for distance, ancestor in ancestors
            if ancestor % 7 == 0
        ]
        assert list(map(tuple, flagged)) == expected[:limit]


@pytest.mark.parametrize("max_length", [1, 4, 9])
def test_max_length_truncates_sponsor_chains(spark, max_length):
    sponsors = make_chain_into_cycle(tail=12, cycle=3)
    chains = collect_by_id(
        build_sponsor_chains(climb.get_sponsors(roster(spark, sponsors)), max_length),
        "chain",
    )
    assert chains == {
        sponsor: reference_chain(sponsor, sponsors)[:max_length]
        for sponsor in sponsors.values()
    }


def test_rollup_counts_cycle_members_and_descendants_once(spark):
    sponsors = make_chain_into_cycle(tail=50, cycle=60)
    chains = [reference_chain(account, sponsors) for account in sponsors]
    levels = {
        root: [chain.index(root) + 1 for chain in chains if root in chain]
        for root in sponsors
    }
    groups = collect_by_id(Rollup(roster(spark, sponsors)).groups(), "size", "depth")
    assert groups == {
        root: (len(depths), max(depths)) for root, depths in levels.items()
    }


def test_rollup_respects_max_level(spark):
    rollup = Rollup(roster(spark, {1: None, 2: 1, 3: 2, 4: 2, 5: 4}), max_level=2)
    assert collect_by_id(rollup.groups(), "size") == {1: 2, 2: 3, 3: 1, 4: 2, 5: 1}


def test_interval_index_matches_downline_membership(spark):
    rng = random.Random(2)
    sponsors = {n: rng.choice([None, *range(max(n - 9, 0), n)]) for n in range(120)}
    index = row_multiset(
        build_interval_index(roster(spark, sponsors)), "id", "position", "last_position"
    )
    assert sorted(position for _, position, _ in index) == list(range(1, 121))
    for root, first, last in index:
        members = {
            account for account, position, _ in index if first <= position <= last
        }
        assert members == {
            account
            for account in sponsors
            if root in reference_chain(account, sponsors)
        }
