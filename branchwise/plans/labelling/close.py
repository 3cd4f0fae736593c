"""Close a campaign: produce all of its labels, reports and lists in one resumable run."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import zero_if_null
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.activity import get_campaign_inactives, get_campaign_newcomers
from branchwise.operators.generations import assign_generations
from branchwise.operators.toplines import Toplines
from branchwise.plans.downlines.sales import (
    REPORT_SCHEMA,
    build_report_downlines,
    build_sales_report,
)
from branchwise.plans.downlines.starts import get_requested_starts
from branchwise.plans.labelling.generations import (
    GENERATION_MEMBERS_SCHEMA,
    GENERATIONS_SCHEMA,
    get_accounts_with_generation,
)
from branchwise.plans.labelling.toplines import LABELLED_SCHEMA, MEMBERS_SCHEMA
from branchwise.plans.periods.orders import INACTIVES_SCHEMA, NEWCOMERS_SCHEMA
from branchwise.rules import CLOSING_CAMPAIGN
from branchwise.scratch import new_scratch_path
from branchwise.session import run_concurrently
from branchwise.sources.catalog import drop_if_exists, overwrite_table, work_table_name
from branchwise.sources.progress import ProgressTracker
from branchwise.sources.schemas import ACCOUNT_VALUE_COLUMNS
from branchwise.sources.tables import PartitionedTable

_INPUTS = (
    "accounts",
    "official_accounts",
    "campaigns",
    "campaign_sales",
    "account_orders",
    "report_requests",
)

# Output name -> (schema, account identifier column, level column).
_OUTPUTS = {
    "topline_assign": (LABELLED_SCHEMA, "id", "generation"),
    "topline_members": (MEMBERS_SCHEMA, "id", "generation"),
    "generation_assign": (GENERATIONS_SCHEMA, "id", "generation"),
    "generation_members": (GENERATION_MEMBERS_SCHEMA, "id", "generation"),
    "hierarchical_sales": (REPORT_SCHEMA, "id", "niveau"),
    "campaign_inactives": (INACTIVES_SCHEMA, "account_key", None),
    "campaign_newcomers": (NEWCOMERS_SCHEMA, "account_key", None),
}


def campaign_close(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int = CLOSING_CAMPAIGN,
    revision: int = 1,
) -> DataFrame:
    """Write the seven outputs of a campaign close and return their control totals.

    Tables are written to ``<output_dir>/closed``, which no other job writes to. Each output
    overwrites only this campaign's partition and then records its row count. A rerun writes the
    pending outputs and recomputes any whose row count no longer matches. To close a campaign again
    after correcting its inputs, pass a new ``revision``.
    """
    inputs = Inputs(spark, data_dir)
    inputs.require(*_INPUTS)
    close_run = _CloseRun(
        inputs,
        f"{output_dir or new_scratch_path(spark, 'close')}/closed",
        campaign,
        revision,
    )
    run_concurrently(
        spark,
        close_run.store_roster_outputs,
        close_run.store_generations,
        close_run.store_desk_lists,
    )
    return reduce(DataFrame.unionByName, map(close_run.control_totals, _OUTPUTS))


class _CloseRun:
    """A single campaign close run. Intermediate results shared by outputs are computed lazily."""

    def __init__(
        self, inputs: Inputs, output_dir: str, campaign: int, revision: int
    ) -> None:
        self._spark = inputs.spark
        self._inputs = inputs
        self._calendar = inputs.calendar
        self._output_dir = output_dir
        self._campaign = campaign
        self._progress = ProgressTracker(
            self._spark, f"{output_dir}/_closed/{campaign}/{revision}"
        )
        self._pending = {
            output_name for output_name in _OUTPUTS if not self._is_intact(output_name)
        }

    def store_roster_outputs(self) -> None:
        """Stage the campaign's roster in a work table and write the three outputs based on it."""
        roster_table = work_table_name(
            self._spark, f"roster_{self._campaign}", owner=self._output_dir
        )
        drop_if_exists(self._spark, roster_table)
        if not self._pending & {
            "topline_assign",
            "topline_members",
            "hierarchical_sales",
        }:
            return
        current_accounts = self._inputs.accounts(
            *ACCOUNT_VALUE_COLUMNS, where=in_campaigns(self._campaign)
        )
        accounts = overwrite_table(current_accounts, roster_table)
        run_concurrently(
            self._spark,
            lambda: self._store_toplines(accounts),
            lambda: self._store_sales(accounts),
        )
        drop_if_exists(self._spark, roster_table)

    def store_generations(self) -> None:
        register = self._inputs.register(where=in_campaigns(self._campaign))
        self._store("generation_assign", lambda: assign_generations(register))
        self._store(
            "generation_members",
            lambda: get_accounts_with_generation(self._read("generation_assign")),
        )

    def store_desk_lists(self) -> None:
        activity_args = (
            self._inputs.table("account_orders"),
            self._calendar,
            self._campaign,
        )
        self._store(
            "campaign_inactives", lambda: get_campaign_inactives(*activity_args)
        )
        self._store(
            "campaign_newcomers", lambda: get_campaign_newcomers(*activity_args)
        )

    def control_totals(self, output_name: str) -> DataFrame:
        _, account_column, level_column = _OUTPUTS[output_name]
        level_sum = (
            zero_if_null(F.sum(level_column))
            if level_column
            else F.lit(None).cast("bigint")
        )
        return self._read(output_name).agg(
            F.lit(output_name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(account_column).alias("account_count"),
            level_sum.alias("level_sum"),
        )

    def _store_toplines(self, accounts: DataFrame) -> None:
        get_toplines = cache(lambda: Toplines(accounts, validate=False))
        self._store("topline_assign", lambda: get_toplines().labelled())
        self._store("topline_members", lambda: get_toplines().members())

    def _store_sales(self, accounts: DataFrame) -> None:
        starts = get_requested_starts(self._inputs)
        sales = self._inputs.sales(where=in_campaigns(self._campaign))
        self._store(
            "hierarchical_sales",
            lambda: build_sales_report(
                build_report_downlines(accounts, starts), accounts, sales
            ),
        )

    def _store(self, output_name: str, compute: Callable[[], DataFrame]) -> None:
        if output_name in self._pending:
            table = self._table(output_name)
            table.replace(compute().select(*table.schema.names), [self._campaign])
            self._progress.record(output_name, str(self._read(output_name).count()))

    def _is_intact(self, output_name: str) -> bool:
        recorded_count = self._progress.note(output_name)
        return (
            bool(recorded_count)
            and int(recorded_count) == self._read(output_name).count()
        )

    def _read(self, output_name: str) -> DataFrame:
        return self._table(output_name).read([self._campaign])

    def _table(self, output_name: str) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._output_dir}/{output_name}", _OUTPUTS[output_name][0]
        )
