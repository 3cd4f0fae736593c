"""Test downline reports on a small tree (A > B, C; B > D > E > G; C > F) and a detached cycle."""

from decimal import Decimal

import pytest

from branchwise import Downlines
from branchwise.errors import SponsorCycleError
from branchwise.operators.downlines import with_preorder_position
from branchwise.plans.downlines.listings import (
    downline_expand,
    downline_indent,
    downline_parent_attr,
    downline_path,
    downline_root_attr,
)
from branchwise.plans.downlines.sales import hierarchical_sales
from branchwise.statements import load_job_sql
from tests.support import (
    assert_matches_sql,
    row_multiset,
    collect_by_id,
    make_df,
    roster,
    write_tables,
)

TREE = {
    1001: (None, "A"),
    1002: (1001, "B"),
    1003: (1001, "C"),
    1004: (1002, "D"),
    1005: (1004, None),
    1006: (1003, "F"),
    1007: (1005, "G"),
    800: (801, "X"),
    801: (800, "Y"),
}


@pytest.fixture(scope="module")
def tree_dir(tmp_path_factory):
    """Write accounts and sales for ``TREE``, where B has status Z1 and C has no sales."""
    accounts = [
        (
            account,
            201901,
            account,
            sponsor,
            account,
            name,
            None,
            "Z1" if name == "B" else "Z2",
        )
        for account, (sponsor, name) in TREE.items()
    ]
    sales = [(account, 201901, Decimal(1)) for account in TREE if account != 1003]
    return write_tables(
        tmp_path_factory.mktemp("tree"), accounts=accounts, campaign_sales=sales
    )


def test_sales_report_is_ordered_and_keeps_descendants_of_non_sellers(spark, tree_dir):
    rows = hierarchical_sales(spark, tree_dir, start_ids=[1001]).collect()
    assert [(row.id, row.nom, row.sponsor_name, row.lineage_ids) for row in rows] == [
        (1001, "  A", None, "/1001"),
        (1002, "    B", "A", "/1001/1002"),
        (1004, "      D", "B", "/1001/1002/1004"),
        (1006, "      F", "C", "/1001/1003/1006"),
        (1005, "        ", "D", "/1001/1002/1004/1005"),
    ]


def test_status_filter_drops_rows_without_pruning_descendants(spark, tree_dir):
    report_df = hierarchical_sales(
        spark, tree_dir, start_ids=[1001], statuses=["Z2"], max_level=3
    )
    assert collect_by_id(report_df, "niveau") == {1001: 1, 1004: 3, 1006: 3}


def test_nested_start_ids_are_expanded_independently(spark, tree_dir):
    members_df = downline_expand(spark, tree_dir, start_ids=[1001, 1002, 1002, 4242])
    actual = row_multiset(members_df, "root_id", "id", "parent_name", "root_name")
    assert actual.total() == 11
    assert {(1001, 1002, "A", "A"), (1002, 1002, None, "B")} <= actual.keys()


def test_start_id_in_cycle_is_reported(spark, tree_dir, tmp_path):
    members_df = downline_expand(
        spark, tree_dir, start_ids=[800, 1003], output_dir=str(tmp_path)
    )
    assert collect_by_id(members_df, "level") == {800: 1, 801: 2, 1003: 1, 1006: 2}
    assert row_multiset(spark.read.parquet(f"{tmp_path}/cyclic_starts")) == {
        (201901, 800, 2): 1
    }


def test_strict_report_raises_only_on_cycle_within_max_level(spark, tree_dir):
    shallow_df = hierarchical_sales(
        spark, tree_dir, start_ids=[800], max_level=2, strict=True
    )
    assert shallow_df.count() == 2
    with pytest.raises(SponsorCycleError, match="800"):
        hierarchical_sales(spark, tree_dir, start_ids=[800], max_level=3, strict=True)


@pytest.mark.parametrize(("max_level", "paths"), [(0, {}), (1, {1003: ">1003"})])
def test_downline_path_with_max_level_zero_or_one(spark, tree_dir, max_level, paths):
    listing_df = downline_path(
        spark, tree_dir, start_ids=[1003], max_level=max_level, separator=">"
    )
    assert collect_by_id(listing_df, "lineage_ids") == paths


def test_name_path_keeps_empty_segment_for_null_and_stops_at_cycle(spark, tree_dir):
    listing_df = downline_path(
        spark, tree_dir, column="account_name", start_ids=[1002, 801]
    )
    assert collect_by_id(listing_df, "lineage_account_name") == {
        1002: "/B",
        1004: "/B/D",
        1005: "/B/D/",
        1007: "/B/D//G",
        801: "/Y",
        800: "/Y/X",
    }


@pytest.mark.parametrize(
    ("listing", "column", "values"),
    [
        (downline_parent_attr, "parent_badge_title", [None, "a", "b", "c", "d", "e"]),
        (downline_root_attr, "root_badge_title", ["a"] * 6),
        (
            downline_indent,
            "nom",
            ["  " * level + name for level, name in enumerate("ABCDEF", 1)],
        ),
        (
            downline_path,
            "lineage_ids",
            ["/1/2/3/4/5/6"[: 2 * level] for level in range(1, 7)],
        ),
    ],
)
def test_listings_cover_six_levels_of_selected_campaign(
    spark, tmp_path, listing, column, values
):
    chain = list(enumerate("ABCDEF", 1))
    accounts = [
        (n, campaign, n, n - 1, n, name, name.lower())
        for campaign in (8, 9)
        for n, name in chain
    ]
    listing_df = listing(
        spark, write_tables(tmp_path, accounts=accounts), start_ids=[1], campaigns=9
    )
    assert collect_by_id(listing_df, column) == dict(enumerate(values, 1))


def test_preorder_position_is_depth_first_with_siblings_in_numeric_order(spark):
    accounts_df = roster(spark, {600: None, 1000: 600, 999: 600, 5000: 999, 700: 1000})
    members_df = Downlines(
        accounts_df, make_df(spark, "id bigint", [(600,)]), max_level=4
    ).members()
    positions = collect_by_id(with_preorder_position(members_df), "position")
    assert positions == {600: 1, 999: 2, 5000: 3, 1000: 4, 700: 5}


def test_start_ids_select_matching_rows_of_full_report(spark, tangled_dir):
    expected_sql = f"FROM ({load_job_sql('hierarchical_sales')}) WHERE topline_calculated IN (21, 1002)"
    report_df = hierarchical_sales(spark, tangled_dir, start_ids=[21, 1002])
    assert_matches_sql(report_df, tangled_dir, expected_sql)
