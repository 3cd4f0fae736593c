"""Tests for ancestor and descendant traversal and incremental relabelling, against brute force."""

import random
from collections import Counter

import pytest

from branchwise import corrected_labels
from branchwise.operators import frontier, toplines
from branchwise.operators.frontier import prune_to_ancestors, prune_to_descendants
from branchwise.plans.downlines.listings import downline_expand
from branchwise.sources.schemas import LABEL_FIELDS, LINK_FIELDS
from branchwise.statements import load_job_sql
from tests.meter import metered
from tests.support import (
    assert_matches_sql,
    row_multiset,
    collect_by_id,
    reference_chain,
    make_df,
    settings,
    write_tables,
)

IDS = [1, 21, 500, *range(501, 525)]
STARTS_SCHEMA = "campaign bigint, id bigint"


def reference_labels(account_id, sponsors):
    def is_root(node):
        return (sponsors[node] or 0) <= 500

    chain = enumerate(reference_chain(account_id, sponsors), 1)
    roots = [(node, depth) for depth, node in chain if is_root(node) and node > 500]
    return (
        roots[-1] if roots else (account_id, 1) if is_root(account_id) else (None, None)
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"BULK_SHARE": 9},
        {},
        {"BULK_SHARE": 9, "MAX_SCANS": 3},
        {"MAX_BROADCAST_KEYS": 1},
    ],
    ids=["frontier", "bulk", "deep", "wide"],
)
def test_incremental_relabel_matches_full_relabel_on_cyclic_graphs(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(frontier, name, value)
    rng = random.Random(3)
    rows = []
    changed_keys = []
    expected = Counter()
    for campaign in range(300):
        old_sponsors = {
            account_id: rng.choice([None, *IDS]) for account_id in rng.sample(IDS, 24)
        }
        new_sponsors = dict(old_sponsors)
        for account_id in rng.sample(IDS, rng.randint(1, 3)):
            changed_keys.append((campaign, account_id))
            new_sponsors[account_id] = rng.choice([None, *IDS])
            if rng.random() < 0.25:
                del new_sponsors[account_id]
        for account_id, sponsor_id in new_sponsors.items():
            old_label = (
                reference_labels(account_id, old_sponsors)
                if account_id in old_sponsors
                else (None, None)
            )
            rows.append((campaign, account_id, sponsor_id, *old_label))
            if (new_label := reference_labels(account_id, new_sponsors)) != old_label:
                expected[(campaign, account_id, sponsor_id, *new_label)] += 1
    actual_df = corrected_labels(
        make_df(spark, f"{LINK_FIELDS}, {LABEL_FIELDS}", rows),
        make_df(spark, STARTS_SCHEMA, changed_keys),
    )
    assert row_multiset(actual_df) == expected


def test_bulk_relabel_ignores_superseded_rows_duplicates_and_deleted_sponsors(
    spark, monkeypatch
):
    monkeypatch.setattr(frontier, "BULK_ACCOUNTS", 0)
    rng = random.Random(4)
    rows = []
    changed_keys = []
    expected = Counter()
    for campaign in range(200):
        old_sponsors = {
            account_id: rng.choice([None, *IDS]) for account_id in rng.sample(IDS, 24)
        }
        old_labels, new_sponsors = {
            account_id: reference_labels(account_id, old_sponsors)
            for account_id in old_sponsors
        }, dict(old_sponsors)
        rows += [
            (1, campaign, *link, *old_labels[link[0]], "I")
            for link in old_sponsors.items()
        ] * 2
        rows += [
            (0, campaign, account_id, 1, 1, 1, "I")
            for account_id in rng.sample(sorted(old_sponsors), 3)
        ]
        for account_id in rng.sample(IDS, 3):
            new_sponsors[account_id], op = rng.choice([None, *IDS]), rng.choice("UUD")
            changed_keys.append((campaign, account_id))
            rows.append(
                (
                    2,
                    campaign,
                    account_id,
                    new_sponsors[account_id],
                    *old_labels.get(account_id, [None] * 2),
                    op,
                )
            )
            if op == "D":
                del new_sponsors[account_id]
        for account_id, sponsor_id in new_sponsors.items():
            if (
                new_label := reference_labels(account_id, new_sponsors)
            ) != old_labels.get(account_id, (None, None)):
                expected[(campaign, account_id, sponsor_id, *new_label)] += 1
    roster_df = make_df(
        spark, f"row_id bigint, {LINK_FIELDS}, {LABEL_FIELDS}, op string", rows
    )
    actual_df = corrected_labels(
        roster_df, make_df(spark, STARTS_SCHEMA, changed_keys), "op <> 'D'"
    )
    assert row_multiset(actual_df.drop("op")) == expected


def test_bulk_relabel_shuffles_campaign_only_twice(spark):
    leaf_rows = [(0, 1, n, n // 100, n // 100, 2) for n in range(100_000, 130_000)]
    root_rows = [(0, 1, n, None, n, 1) for n in range(1000, 1300)]
    moves = [(1, 1, n, 1000, n // 100, 2) for n in range(110_000, 111_100)]
    roster_df = make_df(
        spark,
        f"row_id bigint, {LINK_FIELDS}, {LABEL_FIELDS}",
        leaf_rows + root_rows + moves,
    )
    changed_keys_df = make_df(spark, STARTS_SCHEMA, [move[1:3] for move in moves])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        actual = row_multiset(corrected_labels(roster_df, changed_keys_df))
    assert actual == {(1, move[2], 1000, 1000, 2): 1 for move in moves}
    assert 0 < metrics.rows_shuffled < 2.5 * len(leaf_rows)


def test_moving_leaf_traverses_only_leaf_and_new_sponsor(spark, monkeypatch):
    visited_ids, original_climb = [], toplines.climb

    def spy_climb(sponsors, folds):
        visited_ids.extend(collect_by_id(sponsors, "campaign"))
        return original_climb(sponsors, folds)

    monkeypatch.setattr(toplines, "climb", spy_climb)
    chain_rows = [(1, 600 + n, 599 + n if n else None, 600, n + 1) for n in range(5000)]
    roster_df = make_df(
        spark, f"{LINK_FIELDS}, {LABEL_FIELDS}", [*chain_rows, (1, 9000, 4599, 600, 2)]
    )
    actual_df = corrected_labels(roster_df, make_df(spark, STARTS_SCHEMA, [(1, 9000)]))
    assert row_multiset(actual_df) == {
        (1, 9000, 4599, 600, 4001): 1
    } and visited_ids == [4599]


def test_descendant_traversal_stops_at_leaves_cycles_and_max_level(spark):
    chain_rows = [(1, account_id, account_id - 1) for account_id in range(1, 9)]
    cycle_rows = [(2, 5, 7), (2, 6, 5), (2, 7, 6), (2, 8, 7), (2, 9, None)]
    links_df = make_df(spark, LINK_FIELDS, chain_rows + cycle_rows)
    starts_df = make_df(spark, "id bigint", [(5,), (None,)])
    assert row_multiset(prune_to_descendants(links_df, starts_df)) == Counter(
        chain_rows[4:] + cycle_rows[:4]
    )
    assert row_multiset(
        prune_to_descendants(links_df, starts_df, max_level=2)
    ) == Counter(chain_rows[4:6] + cycle_rows[:2])


def test_ancestor_traversal_stops_at_roots_missing_sponsors_and_cycles(spark):
    expected_rows = [
        (1, 1, None),
        (1, 2, 1),
        (1, 3, 2),
        (2, 3, 99),
        (3, 3, 4),
        (3, 4, 5),
        (3, 5, 4),
    ]
    unrelated_rows = [
        (1, 4, 3),
        (1, 5, 1),
        (3, 6, 5),
        (4, 3, None),
        (None, 3, 1),
        (1, None, 3),
    ]
    starts_df = make_df(
        spark,
        STARTS_SCHEMA,
        [(1, 3), (1, 3), (2, 3), (3, 3), (5, 3), (None, 3), (1, None)],
    )
    assert row_multiset(
        prune_to_ancestors(
            make_df(spark, LINK_FIELDS, expected_rows + unrelated_rows), starts_df
        )
    ) == Counter(expected_rows)


def test_recruit_index_can_omit_start_nodes_and_contain_stale_links(spark):
    links = [(1, 5, 1), (1, 6, 5), (1, 7, 2), (1, 8, 2)]
    index_df = make_df(
        spark, LINK_FIELDS, [(1, 6, 5), (1, 7, 5), (1, 9, 6), *links[2:]]
    )
    actual_df = prune_to_descendants(
        make_df(spark, LINK_FIELDS, links),
        make_df(spark, STARTS_SCHEMA, [(1, 5)]),
        recruits=index_df,
    )
    assert row_multiset(actual_df) == Counter(links[:3])


def test_downline_expand_with_start_ids_matches_subset_of_full_result(
    spark, tangled_dir
):
    expected_sql = (
        f"FROM ({load_job_sql('downline_expand')}) WHERE root_id IN (21, 1002)"
    )
    members_df = downline_expand(spark, tangled_dir, start_ids=[21, 1002])
    assert_matches_sql(members_df, tangled_dir, expected_sql)


def test_expanding_small_deep_downline_does_not_shuffle_unrelated_accounts(
    spark, tmp_path
):
    unrelated_rows = [(n, 1, n, n // 2) for n in range(1000, 51_000)]
    chain_rows = [(n, 1, -n, 1 - n) for n in range(1, 15)]
    data_dir = write_tables(tmp_path, accounts=unrelated_rows + chain_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        levels = collect_by_id(
            downline_expand(spark, data_dir, start_ids=[-1]), "level"
        )
    assert levels == {-n: n for n in range(1, 15)}
    assert 0 < metrics.rows_shuffled < 1000
