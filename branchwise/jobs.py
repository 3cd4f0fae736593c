"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from branchwise.plans.audits import links, reconcile, rows
from branchwise.plans.branches import movements, summaries
from branchwise.plans.downlines import level_sales, listings, requests, sales
from branchwise.plans.estimates import samples, sketches
from branchwise.plans.labelling import backfill, close, generations, toplines
from branchwise.plans.maintenance import corrections, loading, repair
from branchwise.plans.models import forecast, inactivity, segments, suspicion
from branchwise.plans.periods import history, lookups, orders
from branchwise.plans.volumes import compression, indexes, totals
from branchwise.streaming import desk, returns, roster, signups, silences, volumes

_ALL_JOBS = (
    toplines.topline_assign,
    toplines.topline_members,
    toplines.generation_count,
    toplines.campaign_overwrite,
    generations.generation_assign,
    generations.generation_members,
    backfill.topline_backfill,
    close.campaign_close,
    sales.hierarchical_sales,
    sales.topline_sales_report,
    level_sales.downline_level_sales,
    listings.downline_expand,
    listings.downline_status_filter,
    listings.downline_sibling_order,
    listings.downline_parent_attr,
    listings.downline_root_attr,
    listings.downline_path,
    listings.downline_indent,
    requests.downline_depth_limit,
    requests.downline_period_diff,
    requests.upline_chain,
    lookups.campaign_to_id,
    lookups.campaign_from_offset,
    lookups.campaign_shift,
    lookups.order_campaign_assign,
    orders.campaign_newcomers,
    orders.campaign_inactives,
    orders.campaign_reactivations,
    orders.cohort_retention,
    history.campaign_match,
    history.stored_campaign_match,
    history.badge_transitions,
    history.sponsor_history,
    history.recruit_counts,
    history.rolling_volume,
    rows.account_row_audit,
    rows.calendar_audit,
    links.sponsor_cycles,
    links.orphan_branches,
    links.sponsor_change_check,
    reconcile.official_reconcile,
    reconcile.generation_compare,
    reconcile.sales_reconcile,
    reconcile.account_identity_groups,
    totals.group_volume,
    totals.level_volume,
    totals.leg_balance,
    compression.sponsor_compression,
    compression.leader_unit_volume,
    compression.leader_qualification,
    compression.override_payout,
    indexes.ancestor_closure,
    indexes.tree_interval_index,
    summaries.topline_summary,
    summaries.topline_top_sellers,
    summaries.generation_rollup,
    movements.topline_growth,
    movements.topline_flows,
    movements.topline_churn,
    movements.topline_change_impact,
    movements.sponsor_move_common_upline,
    loading.campaign_scan,
    loading.account_export_load,
    loading.insert_select,
    loading.table_reload,
    corrections.update_where,
    corrections.update_from,
    corrections.account_changes_merge,
    repair.roster_repair,
    sketches.approx_active_accounts,
    sketches.approx_volume_quantiles,
    sketches.approx_heavy_sponsors,
    sketches.approx_downline_reach,
    samples.branch_sample,
    inactivity.inactivity_model,
    forecast.volume_forecast,
    segments.sponsor_segments,
    suspicion.suspicious_branches,
    volumes.stream_campaign_volume,
    volumes.stream_topline_daily,
    volumes.stream_upline_credit,
    roster.stream_account_upsert,
    roster.stream_topline_relabel,
    desk.stream_newcomers,
    silences.stream_inactivity_alerts,
    signups.stream_signup_orders,
    returns.stream_return_attribution,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
