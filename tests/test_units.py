"""Test breakaway units against a recursive reference implementation and a hand-computed tree."""

import random
from collections import Counter
from decimal import Decimal

from branchwise.operators import units
from branchwise.operators.units import compute_breakaway_units
from branchwise.sources.schemas import LINK_FIELDS
from tests.support import row_multiset, collect_by_id, reference_chain, make_df

SCHEMA = f"{LINK_FIELDS}, qv decimal(18,2)"


def reference_units(sponsors, volumes):
    def is_on_cycle(account):
        return sponsors[reference_chain(account, sponsors)[-1]] == account

    def compute_unit(account):
        child_units = [
            compute_unit(n)
            for n in sponsors
            if sponsors[n] == account and not is_on_cycle(n)
        ]
        unqualified_units = [
            (size, qv) for size, qv, qualified, _ in child_units if not qualified
        ]
        qv = (volumes[account] or 0) + sum(qv for _, qv in unqualified_units)
        legs = sum(qualified or legs > 0 for *_, qualified, legs in child_units)
        return (
            1 + sum(size for size, _ in unqualified_units),
            qv,
            account > 500 and qv >= 1000,
            legs,
        )

    return {account: compute_unit(account) for account in sponsors}


def test_multi_iteration_trees_match_reference_with_cycles_returns_and_house_accounts(
    spark, monkeypatch
):
    monkeypatch.setattr(units, "PIECE_SPONSORS", 9)
    rng = random.Random(2)
    ids = range(497, 527)
    rows = []
    expected = Counter()
    amounts = [None, *map(Decimal, "0 0.01 250 499.99 500 1000 -300".split())]
    for campaign in range(60):
        sponsors = {account: rng.choice([None, 9999, *ids]) for account in ids}
        volumes = {account: rng.choice(amounts) for account in ids}
        rows += [
            (campaign, account, sponsors[account], volumes[account]) for account in ids
        ]
        expected.update(
            (campaign, n, *unit)
            for n, unit in reference_units(sponsors, volumes).items()
        )
    assert (
        row_multiset(
            compute_breakaway_units(make_df(spark, SCHEMA, rows), Decimal(1000))
        )
        == expected
    )


def test_every_fourth_account_in_long_chain_qualifies(spark):
    chain_rows = [
        (1, account, account + 1, Decimal(250)) for account in range(1001, 1201)
    ]
    units_df = compute_breakaway_units(
        make_df(spark, SCHEMA, chain_rows), Decimal(1000)
    )
    assert collect_by_id(units_df, "unit_size", "qualified", "leader_legs") == {
        account: ((account - 1) % 4 + 1, account % 4 == 0, int(account > 1004))
        for account in range(1001, 1201)
    }
