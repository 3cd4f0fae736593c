"""Tests for topline assignment and both generation schemes, using hand-computed cases."""

import pytest

from branchwise import Toplines, assign_generations, assign_toplines, generation_counts
from branchwise.functions.sql import register_generation_count
from tests.support import row_multiset, collect_by_id, make_df, roster

# id: sponsor, topline, branch generation, official generation
CASES = {
    1: (None, 1, 1, 0),
    21: (None, 21, 1, 0),
    500: (1, 500, 1, 1),
    501: (500, 501, 1, 2),
    502: (501, 501, 2, 3),
    503: (502, 501, 3, 4),
    600: (0, 600, 1, 1),
    601: (None, 601, 1, 1),
    602: (21, 602, 1, 1),
    603: (77, 603, 1, None),
    700: (9999, None, None, None),
    701: (700, None, None, None),
    800: (801, None, None, None),
    801: (800, None, None, None),
    802: (802, None, None, None),
    7: (601, 601, 2, 2),
    900: (7, 601, 3, 3),
    901: (900, 601, 4, 4),
}


@pytest.fixture(scope="module")
def accounts(spark):
    return roster(spark, {account_id: case[0] for account_id, case in CASES.items()})


@pytest.fixture(scope="module")
def toplines(accounts):
    return Toplines(accounts)


def test_topline_labels_for_house_accounts_orphans_and_cycles(toplines):
    labels = collect_by_id(toplines.labelled(), "topline_id", "generation")
    assert labels == {account_id: case[1:3] for account_id, case in CASES.items()}


def test_descendants_of_nested_house_account_belong_to_two_toplines(toplines):
    members = row_multiset(toplines.members(), "id", "topline_id", "generation")
    assert members.total() == 12
    assert {
        (900, 900, 1),
        (900, 601, 3),
        (901, 900, 2),
        (901, 601, 4),
    } <= members.keys()
    assert not {1, 21, 500} & {account_id for account_id, *_ in members}


def test_generation_counts_end_with_empty_generation(toplines):
    counts = row_multiset(
        generation_counts(toplines.labelled()), "generation", "account_count"
    )
    assert sorted(counts) == [(1, 8), (2, 2), (3, 2), (4, 1), (5, 0)]


def test_generation_count_is_callable_from_sql(spark, toplines):
    register_generation_count(toplines.labelled())
    counts_df = spark.sql(
        "SELECT id, generation_count(id, 201901) AS size FROM range(1, 6)"
    )
    assert collect_by_id(counts_df, "size") == {1: 8, 2: 2, 3: 2, 4: 1, 5: 0}


def test_assign_toplines_is_idempotent(toplines):
    assert row_multiset(assign_toplines(toplines.labelled())) == row_multiset(
        toplines.labelled()
    )


def test_assigns_official_generations(accounts):
    generations = collect_by_id(assign_generations(accounts), "generation")
    assert generations == {account_id: case[3] for account_id, case in CASES.items()}


def test_company_accounts_are_generation_zero_regardless_of_sponsor(spark):
    accounts_df = roster(spark, {1: 600, 21: 1, 600: 21, 601: 600})
    assert collect_by_id(assign_generations(accounts_df), "generation") == {
        1: 0,
        21: 0,
        600: 1,
        601: 2,
    }


def test_cycle_through_root_is_labelled_and_reported(spark):
    toplines = Toplines(roster(spark, {600: 7, 7: 600, 601: 7, 8: 8}))
    labels = collect_by_id(toplines.labelled(), "topline_id", "generation")
    assert labels == {600: (600, 1), 7: (600, 2), 601: (600, 3), 8: (8, 1)}
    assert collect_by_id(toplines.cyclic_roots(), "cycle_length") == {600: 2, 8: 1}


def test_campaigns_are_labelled_independently(spark):
    first_df = roster(spark, {1001: None, 1002: 1001, 1003: 1002}, campaign=201901)
    second_df = roster(spark, {1001: None, 1003: 1001, 1004: 1002}, campaign=201902)
    labels = row_multiset(
        assign_toplines(first_df.union(second_df)), "campaign", "id", "generation"
    )
    assert {(201901, 1003, 3), (201902, 1003, 2), (201902, 1004, None)} <= labels.keys()


def test_house_max_id_is_configurable(spark):
    labelled_df = assign_toplines(
        roster(spark, {5: None, 11: 5, 12: 11}), house_max_id=10
    )
    assert collect_by_id(labelled_df, "topline_id") == {5: 5, 11: 11, 12: 11}


def test_id_and_sponsor_id_can_have_different_integer_types(spark):
    rows = [(1, 600, None), (1, 700, 2**40), *((1, n, n - 1) for n in range(601, 610))]
    accounts_df = make_df(spark, "campaign int, id int, sponsor_id bigint", rows)
    expected = {700: None} | {n: n - 599 for n in range(600, 610)}
    assert collect_by_id(assign_toplines(accounts_df), "generation") == expected
