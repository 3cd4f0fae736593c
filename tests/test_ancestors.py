"""Jump tables return the same uplines and lowest common ancestors as brute-force traversal."""

import random
from collections import Counter

from branchwise.operators.ancestors import JumpTables
from branchwise.sources.schemas import LINK_FIELDS
from tests.meter import metered
from tests.support import row_multiset, reference_chain, make_df

PAIRS_SCHEMA = "campaign bigint, one_id bigint, other_id bigint"


def make_jump_tables(spark, trees, pairs):
    links = [
        (campaign, *link)
        for campaign, sponsors in enumerate(trees)
        for link in sponsors.items()
    ]
    lookup_keys = [
        (campaign, account) for campaign, *accounts in pairs for account in accounts
    ]
    return JumpTables(
        make_df(spark, LINK_FIELDS, links),
        make_df(spark, "campaign bigint, id bigint", lookup_keys),
    )


def reference_common_ancestors(trees, pairs):
    for campaign, left, right in set(pairs):
        left_chain, right_chain = (
            reference_chain(account, trees[campaign]) for account in (left, right)
        )
        if common_ancestors := set(left_chain) & set(right_chain):
            lca = next(account for account in left_chain if account in common_ancestors)
            yield campaign, left, right, left_chain.index(lca), right_chain.index(
                lca
            ), lca


def uplines(trees, pairs):
    for campaign, start in {
        (campaign, account) for campaign, *accounts in pairs for account in accounts
    }:
        chain = reference_chain(start, trees[campaign])
        for distance, ancestor in enumerate(chain):
            sponsor = trees[campaign][ancestor]
            end_reason = (
                "top"
                if sponsor is None
                else "cycle" if sponsor in trees[campaign] else "absent"
            )
            yield campaign, start, (
                end_reason if ancestor == chain[-1] else None
            ), ancestor, distance


def test_deep_trees_with_cycles_and_missing_sponsors(spark):
    rng = random.Random(1)

    def pick_sponsor(account):
        if account and rng.random() > 0.02:
            return max(account - rng.randint(1, 3), 0)
        return rng.choice([None, 999, account, *rng.sample(range(120), 4)])

    trees = [
        {account: pick_sponsor(account) for account in range(120)} for _ in range(40)
    ]
    pairs = [
        (campaign, *rng.choices(range(122), k=2))
        for campaign in range(40)
        for _ in range(30)
    ]
    tables = make_jump_tables(spark, trees, pairs)
    assert row_multiset(
        tables.common_uplines(make_df(spark, PAIRS_SCHEMA, pairs))
    ) == Counter(reference_common_ancestors(trees, pairs))
    assert row_multiset(tables.uplines()) == Counter(uplines(trees, pairs))


def test_common_ancestor_shuffle_size_is_bounded_on_deep_trees(spark):
    """Use two branches of 3,000 levels, whose materialised chains would hold nine million ids."""
    tree = {
        account: max(account - 2, 0) if account else None for account in range(6001)
    }
    pairs = [(0, account, account + 1) for account in range(6000)]
    with metered(spark) as metrics:
        actual = row_multiset(
            make_jump_tables(spark, [tree], pairs).common_uplines(
                make_df(spark, PAIRS_SCHEMA, pairs)
            )
        )
    assert actual == Counter(
        (0, n, n + 1, (n + 1) // 2, n // 2 + 1, 0) for n in range(6000)
    )
    assert metrics.bytes_shuffled < 9_000_000
