"""Sponsor-hierarchy analytics on Spark, for organisations stored as one snapshot per period."""

from branchwise.inputs import Inputs
from branchwise.operators.calendar import Calendar, match_campaigns
from branchwise.operators.downlines import Downlines
from branchwise.operators.generations import assign_generations, generation_counts
from branchwise.operators.relabel import corrected_labels
from branchwise.operators.rollup import Rollup
from branchwise.operators.roster import current_rows
from branchwise.operators.toplines import Toplines, assign_toplines
from branchwise.session import build_session
from branchwise.sources.catalog import drop_if_exists, truncate_if_exists
from branchwise.streaming.results import read_stream_table

__all__ = [
    "Calendar",
    "Downlines",
    "Inputs",
    "Rollup",
    "Toplines",
    "assign_generations",
    "assign_toplines",
    "build_session",
    "corrected_labels",
    "current_rows",
    "drop_if_exists",
    "generation_counts",
    "match_campaigns",
    "read_stream_table",
    "truncate_if_exists",
]
