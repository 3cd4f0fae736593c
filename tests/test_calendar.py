"""Test calendar lookups across a year boundary and a cancelled campaign."""

import pytest
from pyspark.sql import functions as F

from branchwise import Calendar
from branchwise.errors import CalendarError
from branchwise.functions.sql import register_calendar_functions
from tests.support import row_multiset, make_df

SCHEMA = "campaign bigint, campaign_id bigint"
PERIODS = [(201825, 25), (201826, 26), (201901, 27), (201902, 28), (201904, 30)]


@pytest.fixture(scope="module")
def calendar(spark):
    return Calendar(make_df(spark, SCHEMA, PERIODS))


def test_shift_crosses_year_boundary_without_skipping_gaps(spark, calendar):
    cases = [
        (201826, 1, 201901),
        (201901, 0, 201901),
        (201902, 1, None),
        (201902, 2, 201904),
        (201825, -1, None),
        (209901, 0, None),
        (None, 0, None),
        (201901, None, None),
    ]
    df = make_df(spark, "campaign bigint, periods int", cases)
    assert row_multiset(
        calendar.shift(df, "shifted", F.col("periods"))
    ) == dict.fromkeys(cases, 1)


def test_with_code_applies_constant_offset_to_ordinal(spark, calendar):
    df = make_df(spark, "campaign_id bigint", [(27,)])
    assert row_multiset(calendar.with_code(df, "code", -2, strict=True)) == {
        (27, 201825): 1
    }


def test_shift_round_trip_returns_original_campaign(calendar):
    shifted_df = calendar.shift(calendar.periods, "there", 2).dropna()
    round_trip_df = calendar.shift(shifted_df, "back", -2, campaign="there")
    assert row_multiset(round_trip_df, "campaign", "back") == {
        (code, code): 1 for code in (201825, 201826, 201902)
    }


def test_scalar_ordinal_and_code_lookups(calendar):
    assert (calendar.ordinal_of(201901), calendar.ordinal_of(201903)) == (27, None)
    assert (calendar.code_of(27, offset=-2), calendar.code_of(29)) == (201825, None)


def test_lookups_can_be_called_from_sql(spark, calendar):
    register_calendar_functions(calendar.periods)
    shifted_df = spark.sql("""
        SELECT code, campaign_code(campaign_ordinal(code), 1)
        FROM VALUES (201826), (201902), (209901) AS asked (code)
    """)
    assert row_multiset(shifted_df).keys() == {
        (201826, 201901),
        (201902, None),
        (209901, None),
    }


def test_strict_lookup_raises_on_missing_campaign(spark, calendar):
    with pytest.raises(CalendarError, match="campaign 201903"):
        calendar.with_ordinal(
            make_df(spark, "campaign bigint", [(201903,)]), strict=True
        )
    with pytest.raises(CalendarError, match="campaign_id 29"):
        calendar.shift(
            make_df(spark, "campaign bigint", [(201902,)]), "next", 1, strict=True
        )


@pytest.mark.parametrize("extra", [(201825, 99), (209901, 25), (None, 99)])
def test_calendar_rejects_duplicate_or_null_keys(spark, extra):
    with pytest.raises(CalendarError):
        Calendar(make_df(spark, SCHEMA, [*PERIODS, extra]))
