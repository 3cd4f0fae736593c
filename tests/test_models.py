"""Tests for models against holdout campaigns and baselines, and for ranking of injected fraud."""

import random
import shutil
from decimal import Decimal

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from branchwise.jobs import JOBS
from branchwise.plans.models.forecast import volume_forecast
from branchwise.plans.models.inactivity import inactivity_model
from branchwise.plans.models.segments import sponsor_segments
from branchwise.plans.models.suspicion import FRAUD_SIGNALS, suspicious_branches
from branchwise.statements import prepend_view_ctes
from tests.support import (
    assert_matches_sql,
    row_multiset,
    collect_by_id,
    check_concurrently,
    write_tables,
)

# SQL for the observed (non-prediction) columns of each model's result.
GROUND_TRUTH_QUERIES = {
    "inactivity_model": """
        SELECT account_key, NOT bool_or(campaign = 201909) AS went_inactive
        FROM key_activity GROUP BY account_key HAVING bool_or(campaign = 201908)
    """,
    "volume_forecast": """
        SELECT a.id, coalesce(a.qv, 0) AS last_qv, coalesce(b.qv, 0) AS actual_qv
        FROM current_accounts a LEFT JOIN current_accounts b ON b.id = a.id AND b.campaign = 201908
        WHERE a.campaign = 201907
    """,
    "sponsor_segments": """
        SELECT a.id, count(*) AS recruits, coalesce(a.qv, 0) AS own_qv,
               coalesce(sum(b.qv), 0)::DECIMAL(28, 2) AS recruit_qv
        FROM current_accounts a JOIN current_accounts b USING (campaign)
        WHERE campaign = 201907 AND b.sponsor_id = a.id AND b.id <> a.id GROUP BY a.id, a.qv
    """,
}


def copy_with_transform(data_dir, target_dir, table_name, transform):
    shutil.copytree(data_dir, target_dir, copy_function=shutil.copyfile)
    pq.write_table(
        transform(pq.read_table(f"{data_dir}/{table_name}.parquet")),
        target_dir / f"{table_name}.parquet",
    )
    return str(target_dir)


def before_campaign_filter(campaign):
    return lambda table: table.filter(pc.field("campaign") < campaign)


def area_under_roc(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_inactivity_model_beats_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    scored_pdf = inactivity_model(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    metrics = spark.read.parquet(f"{tmp_path}/inactivity_quality").first()
    auc = area_under_roc(
        scored_pdf.risk.to_numpy(), scored_pdf.went_inactive.to_numpy()
    )
    assert (
        metrics["model"] == pytest.approx(auc, abs=1e-3) and auc > metrics["baseline"]
    )
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.went_inactive.mean(), abs=0.05
    )

    no_holdout_dir = copy_with_transform(
        medium_dir, tmp_path / "in", "account_orders", before_campaign_filter(201909)
    )
    no_holdout_risks = dict(
        row_multiset(
            inactivity_model(spark, no_holdout_dir), "account_key", "risk"
        ).keys()
    )
    assert no_holdout_risks == dict(zip(scored_pdf.account_key, scored_pdf.risk))


def test_volume_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    scored_pdf = volume_forecast(spark, medium_dir, output_dir=str(tmp_path)).toPandas()
    metrics = spark.read.parquet(f"{tmp_path}/volume_quality").first()
    mae = (scored_pdf.forecast_qv - scored_pdf.actual_qv.astype(float)).abs().mean()
    assert metrics["model"] == pytest.approx(mae) and mae < 0.9 * metrics["baseline"]

    no_holdout_dir = copy_with_transform(
        medium_dir, tmp_path / "in", "accounts", before_campaign_filter(201908)
    )
    no_holdout_forecasts = collect_by_id(
        volume_forecast(spark, no_holdout_dir), "forecast_qv"
    )
    assert no_holdout_forecasts == dict(zip(scored_pdf.id, scored_pdf.forecast_qv))


def test_segments_are_compact_and_independent_of_row_order(spark, medium_dir, tmp_path):
    segments_pdf = sponsor_segments(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    segments_pdf = segments_pdf.sort_values(["recruits", "id"])
    features = np.log1p(
        segments_pdf[["recruits", "own_qv", "recruit_qv"]].to_numpy(float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = segments_pdf.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(features, 5)
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() < baseline_sse
    model_rows = (
        spark.read.parquet(f"{tmp_path}/segment_model").orderBy("segment").collect()
    )
    assert np.allclose(
        [[feature.centre for feature in row[1:]] for row in model_rows], centroids
    )

    reversed_dir = copy_with_transform(
        medium_dir, tmp_path / "in", "accounts", lambda table: table[::-1]
    )
    assert collect_by_id(sponsor_segments(spark, reversed_dir), "segment") == dict(
        zip(segments_pdf.id, segments)
    )


@pytest.mark.parametrize("data", ["tangled", "tiny", "empty"])
def test_models_score_every_row_on_edge_case_data(spark, tangled_dir, tmp_path, data):
    tiny_tables = {
        "campaigns": [(201907, 59), (201908, 60), (201909, 61)],
        "accounts": [(1, 201907, 600, None), (2, 201907, 601, 600)],
        "account_orders": [(1, 5, 201907), (2, 5, 201908)],
    }
    tables = tiny_tables if data == "tiny" else {}
    data_dir = tangled_dir if data == "tangled" else write_tables(tmp_path, **tables)

    def check_job(job):
        result_df = JOBS[job](spark, data_dir)
        (prediction_col,) = {"risk", "forecast_qv", "segment"} & set(result_df.columns)
        assert_matches_sql(
            result_df.drop(prediction_col),
            data_dir,
            prepend_view_ctes(GROUND_TRUTH_QUERIES[job]),
        )
        assert all(
            np.isfinite(value) for (value,) in row_multiset(result_df, prediction_col)
        )

    check_concurrently(check_job, *GROUND_TRUTH_QUERIES)


def test_legs_with_injected_fraud_rank_highest(spark, tmp_path):
    """Use 20 synthetic legs of 12 sign-ups, four of which each have a different fraud pattern."""
    expected_signals = {
        1100: "stacked",
        1200: "sham",
        1300: "shuffled",
        1400: "returned",
    }
    rng, links, returns = random.Random(8), [(600, None)], []
    for leg_id in range(1000, 3000, 100):
        member_ids = range(leg_id + 1, leg_id + 13)
        links += [
            (leg_id, 600),
            *((n, n - 1 if leg_id == 1100 else leg_id) for n in member_ids),
        ]
        returns += [
            (-n, n)
            for n in member_ids
            if rng.random() < (0.7 if leg_id == 1400 else 0.02)
        ]
    data_dir = write_tables(
        tmp_path,
        campaigns=[(7, 7)],
        accounts=[(n, 7, n, sponsor_id, n) for n, sponsor_id in links],
        account_orders=[
            (n, n, 7, "web", Decimal(50))
            for n, sponsor_id in links
            if sponsor_id != 1200
        ],
        account_changes=[
            (n, "U", 7, n, None if sponsor_id == 1300 else sponsor_id)
            for n, sponsor_id in links
        ],
        order_returns=returns,
    )
    ranked_legs = suspicious_branches(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in ranked_legs] == list(range(1, 21))
    assert {
        row.leg_id: max(FRAUD_SIGNALS, key=row.asDict().get) for row in ranked_legs[:4]
    } == expected_signals


def test_leg_whose_fake_signups_all_churned_ranks_first(spark, tmp_path):
    """Use 10 synthetic legs. Sign-ups in leg 1500 never order and have churned by campaign 3."""
    links = [(campaign, 600, None) for campaign in (1, 2, 3, 999_999)] + [
        (999_999, 9000, 600)
    ]
    for leg_id in range(1000, 2000, 100):
        links += [(campaign, leg_id, 600) for campaign in (1, 2, 3)]
        links += [
            (campaign, leg_id + n, leg_id)
            for campaign in ([2] if leg_id == 1500 else [2, 3])
            for n in range(1, 9)
        ]
    buyer_ids = {
        account_id for _, account_id, sponsor_id in links if sponsor_id != 1500
    }
    data_dir = write_tables(
        tmp_path,
        campaigns=[(campaign, campaign) for campaign in (1, 2, 3)],
        accounts=[(n, *link, link[1]) for n, link in enumerate(links)],
        account_orders=[
            (account_id, account_id, 3, "web", Decimal(1)) for account_id in buyer_ids
        ],
    )
    top_leg, *other_legs = (
        suspicious_branches(spark, data_dir).orderBy("place").collect()
    )
    assert (top_leg.leg_id, top_leg.n, top_leg.sham) == (1500, 11, 8)
    base_rate = 8 / (11 + 9 * 19)
    assert top_leg.score == pytest.approx(
        (8 - 11 * base_rate) / (11 * base_rate * (1 - base_rate)) ** 0.5
    )
    assert [row.score for row in other_legs] == [0] * 9
