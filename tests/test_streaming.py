"""Streaming results are independent of arrival order, batch size, restarts and batch retries."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from branchwise import read_stream_table
from branchwise.jobs import JOBS
from branchwise.sources.schemas import INPUT_SCHEMAS
from branchwise.statements import load_job_sql, prepend_view_ctes
from branchwise.streaming import journal, silences
from branchwise.streaming.run import StreamSource, StreamRun
from tests.meter import labelled, metered, metered_by_label
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    row_multiset,
    collect_by_id,
    changed_folders,
    check_concurrently,
    data_files,
    make_df,
    settings,
    write_tables,
)
from tests.tangle import EPOCH

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
SOURCE_TABLES = ("account_orders", "account_changes", "order_returns")
KEY_LOOKUP_JOBS = (
    "stream_topline_daily",
    "stream_upline_credit",
    "stream_return_attribution",
)
LANDING_BATCHES = 4


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_landing_batches(data_dir, landing_dir, batch_ids):
    """Randomly split each source table and write the given batches to the landing directory."""
    for table in SOURCE_TABLES:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        shuffled = random.Random(5).sample(range(len(rows)), len(rows))
        (landing_dir / table).mkdir(parents=True, exist_ok=True)
        for batch_id in batch_ids:
            if indices := shuffled[batch_id::LANDING_BATCHES]:
                pq.write_table(
                    rows.take(indices), landing_dir / table / f"{batch_id}.parquet"
                )


def write_landing_files(landing_dir, name, *table_rows):
    """Write one file per table, in ``SOURCE_TABLES`` order. Omitted tables get an empty file."""
    for table, rows in zip_longest(SOURCE_TABLES, table_rows, fillvalue=[]):
        (landing_dir / table).mkdir(parents=True, exist_ok=True)
        path = landing_dir / table / f"{name}.parquet"
        pq.write_table(make_arrow_table(INPUT_SCHEMAS[table], rows), path)


@pytest.fixture(scope="module")
def interrupted(spark, tangled_dir, tmp_path_factory):
    """Restart each job after a failure between applying and committing batch 1.

    Return the result futures by job name, and the output directory.
    """
    base_dir = tmp_path_factory.mktemp("interrupted")
    original_consume = StreamRun.consume

    def consume_with_failure(run, stream, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped on purpose")

        original_consume(run, stream, apply_then_fail)

    def run_all_jobs():
        options = {
            "output_dir": str(base_dir),
            "feed": StreamSource(f"{base_dir}/landing", files_per_batch=1),
        }
        with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
            return {
                job: pool.submit(JOBS[job], spark, tangled_dir, **options)
                for job in STREAMING_JOBS
            }

    write_landing_batches(tangled_dir, base_dir / "landing", [0, 1, 2])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "consume", consume_with_failure)
        for future in run_all_jobs().values():
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                future.result()
    write_landing_batches(tangled_dir, base_dir / "landing", [3])
    return run_all_jobs(), base_dir


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restarted_stream_has_no_missing_or_duplicate_rows(
    interrupted, tangled_dir, job
):
    futures, _ = interrupted
    assert_matches_sql(futures[job].result(), tangled_dir, load_job_sql(job))


def test_read_stream_table_needs_only_job_name_and_output_dir(
    spark, interrupted, tangled_dir, tmp_path
):
    _, output_dir = interrupted

    def check_output(job):
        assert_matches_sql(
            read_stream_table(spark, job, str(output_dir)),
            tangled_dir,
            load_job_sql(job),
        )

    check_concurrently(check_output, *STREAMING_JOBS)
    with pytest.raises(FileNotFoundError, match="has not run"):
        read_stream_table(spark, "stream_newcomers", str(tmp_path))


@pytest.mark.parametrize(
    ("log", "column", "source"),
    [
        (
            "newcomers/welcome_list",
            "account_key",
            "account_orders WHERE account_key IS NOT NULL",
        ),
        (
            "account_upsert/change_quarantine",
            "change_id",
            "account_changes WHERE campaign IS NULL OR id IS NULL",
        ),
        (
            "campaign_volume/ignored_orders",
            "order_id",
            "account_orders LEFT JOIN campaigns USING (campaign) "
            "WHERE account_key IS NULL OR campaign_id IS NULL",
        ),
        ("upline_credit/unmatched_orders", "order_id", "order_owners WHERE id IS NULL"),
    ],
)
def test_side_outputs_contain_each_entry_once(
    spark, interrupted, tangled_dir, log, column, source
):
    _, output_dir = interrupted
    entries_df = spark.read.parquet(f"{output_dir}/{log}").select(column)
    assert_matches_sql(
        entries_df,
        tangled_dir,
        prepend_view_ctes(f"SELECT DISTINCT {column} FROM {source}"),
    )


def test_account_change_relabels_only_its_campaign(spark, tmp_path):
    rows = [
        (n, campaign, 600 + n, 599 + n if n else None)
        for campaign in (1, 2)
        for n in range(3)
    ]
    promotion = {
        "change_id": 1,
        "op": "U",
        "campaign": 2,
        "id": 601,
        "changed_at": EPOCH,
    }
    data_dir = write_tables(tmp_path / "in", accounts=rows, account_changes=[promotion])
    options = {
        "output_dir": f"{tmp_path}/out",
        "feed": StreamSource(f"{tmp_path}/landing"),
    }
    labels_dir = f"{tmp_path}/out/topline_relabel/labels"

    write_landing_batches(data_dir, tmp_path / "landing", [])
    JOBS["stream_topline_relabel"](spark, data_dir, **options)
    files_before = data_files(labels_dir)
    write_landing_batches(data_dir, tmp_path / "landing", [0])
    labels_df = JOBS["stream_topline_relabel"](spark, data_dir, **options)
    assert collect_by_id(labels_df.filter("campaign = 2"), "topline_id") == {
        600: 600,
        601: 601,
        602: 601,
    }
    assert changed_folders(files_before, data_files(labels_dir)) == {
        "delta-1-0/campaign=2"
    }


@pytest.fixture(scope="module")
def small_batches(spark, tmp_path_factory):
    """Return a 100-row batch's metrics by job and account count, and the larger store's new files.

    The stores are first loaded with eight months of monthly sign-ups, orders and returns for
    every account.
    """
    months = [EPOCH + timedelta(days=30 * month) for month in range(8)]
    base_dirs = {size: tmp_path_factory.mktemp("small-batch") for size in (500, 5000)}

    def make_events(id_prefix, campaign, event_time, account_ids, sponsor_id):
        event_ids = {n: id_prefix * 100_000 + n for n in account_ids}
        orders = [
            (event_ids[n], n, campaign, "web", None, event_time, event_time)
            for n in account_ids
        ]
        changes = [
            (event_ids[n], "I", campaign, n, sponsor_id, n, *[None] * 4, event_time)
            for n in account_ids
        ]
        return orders, changes, [(event_ids[n], 700_000 + n) for n in account_ids]

    def run_case(case):
        job, base_dir = case[0], base_dirs[case[1]]
        with labelled(spark, str(case)):
            JOBS[job](
                spark,
                f"{base_dir}/in",
                output_dir=f"{base_dir}/out",
                feed=StreamSource(f"{base_dir}/landing"),
            )

    for size, base_dir in base_dirs.items():
        ids = range(1001, 1000 + size)
        edges = [(1000, None), *((n, 1000) for n in ids)]
        accounts = [
            (n, campaign, n, sponsor_id, n)
            for campaign in range(8)
            for n, sponsor_id in edges
        ]
        write_tables(
            base_dir / "in",
            campaigns=[(campaign, campaign) for campaign in range(8)],
            accounts=accounts,
        )
        history = [
            make_events(campaign, campaign, ts, ids, 1000)
            for campaign, ts in enumerate(months)
        ]
        write_landing_files(
            base_dir / "landing", "history", *(sum(rows, []) for rows in zip(*history))
        )
    cases = [(job, size) for job in STREAMING_JOBS for size in base_dirs]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        check_concurrently(run_case, *cases)
        files_before = data_files(base_dirs[5000] / "out")
        new_events = make_events(
            9, 7, months[7] + timedelta(hours=1), range(1400, 1500), 1001
        )
        for base_dir in base_dirs.values():
            write_landing_files(base_dir / "landing", "news", *new_events)
        with metered_by_label(spark, only_batches=True) as metrics_by_case:
            check_concurrently(run_case, *cases)
    new_files = data_files(base_dirs[5000] / "out").items() - files_before.items()
    return metrics_by_case, {
        name: base_dirs[5000] / "out" / name for name, _ in new_files
    }


def test_small_batch_writes_only_incremental_rows(small_batches):
    rows_written = Counter()
    for name, path in small_batches[1].items():
        # Sales key lookup tables are built from the roster at job startup, not per batch.
        if name.endswith(".parquet") and "/key_" not in name:
            rows_written["/".join(name.split("/")[:2])] += pq.read_metadata(
                path
            ).num_rows
    assert rows_written == {
        "campaign_volume/totals": 100,
        "topline_daily/totals": 1,
        "upline_credit/totals": 101,
        "account_upsert/roster": 100,
        "topline_relabel/labels": 100,
        "topline_relabel/recruits": 100,
        "newcomers/first_orders": 100,
        # Two rows per key: its open inactivity period and the node covering its eight months.
        "inactivity_alerts/alerts": 200,
        "inactivity_alerts/timers": 100,
        # Each order counts towards both the new and the previous sign-up for its key.
        "signup_orders/signups": 200,
        "return_attribution/returns": 100,
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_small_batch_cost_stays_bounded_on_10x_larger_store(small_batches, job):
    small_metrics, large_metrics = (
        small_batches[0][str((job, size))] for size in (500, 5000)
    )
    assert 0 < large_metrics.rows_shuffled <= 1.2 * small_metrics.rows_shuffled
    # Jobs that look up accounts scan only the batch's campaign.
    scans_by_job = {"stream_topline_relabel": 4} | dict.fromkeys(KEY_LOOKUP_JOBS, 1)
    assert (
        large_metrics.rows_read - small_metrics.rows_read
        <= 2 * 4500 * scans_by_job.get(job, 0) + 100
    )


def test_alerts_open_on_event_time_close_on_new_order_and_retract_on_late_data(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in")
    source = StreamSource(f"{tmp_path}/landing")

    def run_batch(name, *orders):
        events = [(key, EPOCH + timedelta(days=day)) for key, day in orders]
        write_landing_files(
            tmp_path / "landing",
            name,
            [(0, key, *[None] * 3, ts, ts) for key, ts in events],
        )
        alerts_df = JOBS["stream_inactivity_alerts"](
            spark, data_dir, output_dir=data_dir, feed=source
        )
        day_exprs = (
            f"(unix_seconds({column}) - {EPOCH.timestamp():.0f}) div 86400"
            for column in time_columns
        )
        return set(
            row_multiset(alerts_df.selectExpr("account_key", *day_exprs)).elements()
        )

    time_columns = ("last_ordered_at", "resumed_at")
    historical_alert = (3, -90_000, 10)
    assert run_batch("first", (1, 0), (2, 0), (3, -90_000), (3, 10)) == {
        historical_alert
    }
    assert run_batch("just in time", (2, 28)) == {historical_alert}
    assert run_batch("clock only", (None, 29)) == {historical_alert, (1, 0, None)}
    assert run_batch("return", (1, 35)) == {historical_alert, (1, 0, 35)}
    assert run_batch("late", (1, 20)) == {historical_alert}


def test_large_order_batch_scales_task_count_not_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(silences, "ORDERS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(silences, "ORDERS_PER_STATE_PARTITION", 300, raising=False)
    timestamps = [EPOCH + timedelta(hours=n) for n in range(3000)]
    orders = [(n, n % 1500, *[None] * 3, ts, ts) for n, ts in enumerate(timestamps)]
    data_dir = write_tables(tmp_path / "in", account_orders=orders)
    write_landing_files(tmp_path / "landing", "backlog", orders)
    with metered(spark) as metrics:
        alerts_df = JOBS["stream_inactivity_alerts"](
            spark, data_dir, feed=StreamSource(f"{tmp_path}/landing")
        )
    assert_matches_sql(alerts_df, data_dir, load_job_sql("stream_inactivity_alerts"))
    # The keys have 9,000 nodes in total; each task should hold only a fraction of them.
    assert 0 < metrics.most_rows_of_a_task <= len(orders)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_return_is_unmatched_until_refund_and_original_order_arrive(spark, tmp_path):
    accounts = [(1, 7, 600, None, 1), (2, 7, 602, 600, 5), (3, 7, 601, 600, 5)]
    data_dir = write_tables(tmp_path / "in", accounts=accounts)

    def run_batch(name, orders, returns=()):
        rows = [
            (n, key, campaign, "web", Decimal(qv), EPOCH, EPOCH)
            for n, key, campaign, qv in orders
        ]
        write_landing_files(tmp_path / "landing", name, rows, [], returns)
        options = {"output_dir": data_dir, "feed": StreamSource(f"{tmp_path}/landing")}
        return sorted(
            row_multiset(
                JOBS["stream_return_attribution"](spark, data_dir, **options)
            ).elements()
        )

    unmatched = run_batch(
        "refunds", [(2, 5, 8, -4), (3, 6, 8, -4)], [(2, 1), (2, 1), (3, 1)]
    )
    assert unmatched == [(order_id, "unmatched", *[None] * 4) for order_id in (2, 3)]
    assert run_batch("purchase", [(1, 5, 7, 10)]) == [
        (2, "charged", 7, 601, 600, -4),
        (3, "invalid", *[None] * 4),
    ]


def test_signup_orders_avoids_join_explosion_on_hot_key(spark, tmp_path):
    timestamps = [EPOCH + timedelta(seconds=n) for n in range(3000)]
    data_dir = write_tables(
        tmp_path,
        account_orders=[(n, 5, *[None] * 3, ts, ts) for n, ts in enumerate(timestamps)],
        account_changes=[
            (n, "I", 1, n, 1, 5, *[None] * 4, ts, ts) for n, ts in enumerate(timestamps)
        ],
    )
    with metered(spark) as metrics:
        signups_df = JOBS["stream_signup_orders"](
            spark, data_dir, feed=StreamSource(replay_batches=1)
        )
    assert collect_by_id(signups_df, "order_count") == {
        n: 3000 - n for n in range(3000)
    }
    assert metrics.rows_shuffled + metrics.rows_written < 3000 * 3000 / 20


def test_journal_compacts_and_applies_batches_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FANOUT", 2)
    schema = "campaign bigint, amount bigint"
    totals = journal.Journal(
        spark, str(tmp_path), schema, journal.sum_by_key(["campaign"]), "campaign"
    )
    expected = Counter()
    for batch_id in range(7):
        previous_totals = dict(expected)
        expected[batch_id % 3] += 10**batch_id
        delta_df = make_df(spark, schema, [(batch_id % 3, 10**batch_id)])
        with monkeypatch.context() as patch:
            patch.setattr(journal.files, "write_text", lambda *_: None)
            totals.add(delta_df, batch_id)
        assert dict(row_multiset(totals.read()).keys()) == previous_totals
        for _ in range(2):
            totals.add(delta_df, batch_id)
        assert (
            dict(row_multiset(totals.read(before=batch_id)).keys()) == previous_totals
        )
    assert dict(row_multiset(totals.read()).keys()) == expected
    assert len(list(tmp_path.glob("delta-*"))) == 3


def test_replay_runs_in_multiple_batches_and_is_not_reprocessed(
    spark, small_dir, tmp_path
):
    options = {"output_dir": str(tmp_path), "feed": StreamSource(replay_batches=2)}
    for _ in range(2):
        totals_df = JOBS["stream_campaign_volume"](spark, small_dir, **options)
    assert data_files(f"{tmp_path}/campaign_volume/progress/commits").keys() == {
        "0",
        "1",
    }
    assert_matches_sql(totals_df, small_dir, load_job_sql("stream_campaign_volume"))


def test_polling_stream_ingests_new_files(spark, tangled_dir, tmp_path):
    write_landing_batches(tangled_dir, tmp_path / "landing", [0, 1])
    source = StreamSource(f"{tmp_path}/landing", poll_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS["stream_newcomers"], spark, tangled_dir, feed=source)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Files must appear atomically, so stage them elsewhere and hard-link them in.
            write_landing_batches(tangled_dir, tmp_path / "later", [2, 3])
            for path in (tmp_path / "later/account_orders").iterdir():
                (tmp_path / "landing/account_orders" / path.name).hardlink_to(path)
            # The first call may return on a file listing that started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), tangled_dir, load_job_sql("stream_newcomers"))
