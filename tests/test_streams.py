"""Streaming stages must match their reference SQL regardless of batch boundaries, failures and restarts."""

import os
import time
from collections import Counter
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NAN,
    append_file,
    timestamp_at,
    generate_edge_case_tables,
    body,
    event,
    frame,
    message,
    stored,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.routes import parametrize_slicing, shuffled, sliced
from tillwatch.operators.counters import resume_summary
from tillwatch.operators.messages import decode_verdicts, verdict_log
from tillwatch.operators.revenue import revenue_by
from tillwatch.operators.snapshots import entry_item, recent_entries
from tillwatch.plans import intake_sql, monitors_sql, screening_sql, storage_sql
from tillwatch.schemas import (
    BY_COUNTRY,
    BY_STATUS,
    MESSAGE,
    ORDER_FIELDS,
    RECENT_ORDERS,
    RISK_UPDATE,
)
from tillwatch.sources.commits import Commits
from tillwatch.sources.keyed_table import BUCKET
from tillwatch.sources.shop import ShopStorage
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.sources.topics import OrderTopic
from tillwatch.streaming.account_watch import (
    BurstMonitor,
    ExpiringRateLimiter,
    LimitAlerts,
)
from tillwatch.streaming.drain import Drain, LiveTotalsDrain
from tillwatch.streaming.intake import Gateway, Intake
from tillwatch.streaming.latency_watch import LatencyMonitor
from tillwatch.streaming.logged_drain import LoggedDrain
from tillwatch.streaming.monitors import (
    StreamDeduplicator,
    filter_approved_sales,
    track_minute_traffic,
    track_sliding_revenue,
)
from tillwatch.streaming.order_flow import OrderPipeline
from tillwatch.streaming.worker import FraudWorker

pytestmark = pytest.mark.side_by_side

NUM_PARTS = 3


@pytest.fixture(scope="module", autouse=True)
def failing_writes():
    """Raise right after the first commit to each log and table of a harness with fault injection enabled."""
    original_add = Commits.add

    def add_then_crash(commits, name, writer):
        original_add(commits, name, writer)
        for folder, failed_paths in list(StreamHarness.crashing.items()):
            if (
                Path(commits.path).is_relative_to(folder)
                and commits.path not in failed_paths
            ):
                failed_paths.add(commits.path)
                raise OSError("the process was lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Commits, "add", add_then_crash)
        yield


class StreamHarness:
    """Test harness that writes ``streamed_tables`` incrementally and restarts the stages that read them."""

    crashing: dict[Path, set[str]] = {}

    def __init__(
        self, spark, folder: Path, *streamed_tables: str, **tables: list[tuple]
    ):
        self.spark = spark
        self.folder = folder
        self.tables = generate_edge_case_tables() | tables
        self.data_dir = write_tables(
            folder / "data", **self.tables | dict.fromkeys(streamed_tables, ())
        )
        self.shop = ShopStorage(spark, str(folder / "shop"))
        self._streamed = streamed_tables

    def path(self, name):
        return str(self.folder / name)

    def read(self, name):
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name):
        return stream_table(self.spark, self.data_dir, name)

    def run(self, *stage_factories):
        """Append the input in parts, rebuilding the stages for each. A second stream gets its parts in reverse."""
        for step in range(NUM_PARTS):
            for name, part in zip(self._streamed, (step, NUM_PARTS - 1 - step)):
                rows = self.tables[name]
                append_file(
                    self.data_dir,
                    name,
                    rows[
                        len(rows)
                        * part
                        // NUM_PARTS : len(rows)
                        * (part + 1)
                        // NUM_PARTS
                    ],
                )
            for build_stage in stage_factories:
                if step == 1:
                    self.crash_after_each_write(build_stage)
                else:
                    build_stage().catch_up()
        return stage_factories[-1]()

    def crash_after_each_write(self, build_stage):
        StreamHarness.crashing[self.folder] = set()
        while True:
            try:
                build_stage().catch_up()
                break
            except (StreamingQueryException, OSError) as error:
                assert "the process was lost" in str(error)
        assert StreamHarness.crashing.pop(self.folder)

    def check(self, result_df, reference_sql):
        assert_matches_sql(result_df, reference_sql, self.data_dir)


def build_worker(harness, batch_rows=None):
    stream_df = harness.stream("order_messages")
    shop = harness.shop
    return FraudWorker(
        stream_df,
        shop.risk_list,
        shop.verdict_queue,
        harness.path("worker"),
        batch_rows=batch_rows,
    )


@pytest.mark.parametrize("portions", [None, 2])
def test_worker(spark, tmp_path, portions):
    harness = StreamHarness(spark, tmp_path, "order_messages")
    harness.shop.set_up(harness.read("risk_countries"))
    harness.shop.risk_list.update(harness.read("risk_updates"))
    batch_rows = (
        portions and len(harness.tables["order_messages"]) // (NUM_PARTS * portions) + 1
    )
    worker = harness.run(lambda: build_worker(harness, batch_rows))
    assert len(list(Path(worker.decisions.path).glob("commit=*"))) == NUM_PARTS * (
        portions or 1
    )
    verdicts_df = decode_verdicts(harness.shop.verdict_queue.read()).withColumnRenamed(
        "sent_at", "decided_at"
    )
    published_df = verdicts_df.select(
        "message_id", *ORDER_FIELDS, "status", "reason", "decided_at"
    )
    harness.check(published_df, screening_sql.FRAUD_WORKER_STREAM)
    processed_df = verdicts_df.select("message_id").union(
        worker.quarantine.read().select("message_id")
    )
    assert {row.message_id for row in processed_df.collect()} == {
        row[0] for row in harness.tables["order_messages"]
    }


@sliced
def test_worker_resumes_from_saved_counters(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_messages")
    harness.shop.risk_list.set_up(harness.read("risk_countries"))
    assert build_worker(harness).load_counters(harness.read("velocity_states"))
    initial_counters_df = build_worker(harness).counters.read()
    worker = harness.run(lambda: build_worker(harness))
    assert not worker.load_counters(harness.read("velocity_states"))
    summary_df = resume_summary(
        initial_counters_df,
        worker.decisions.read(),
        worker.counters.read().drop(BUCKET),
    )
    harness.check(summary_df, screening_sql.VELOCITY_STATE_RESUME)


def test_running_worker_applies_risk_list_updates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_messages")
    worker = build_worker(harness)
    query = worker.start(wait_seconds=0.1)
    for i, is_risk in enumerate([False, True, False]):
        harness.shop.risk_list.update(
            frame(spark, [(i, "CR", is_risk, timestamp_at(i))], RISK_UPDATE)
        )
        append_file(harness.data_dir, "order_messages", [message(i, i)])
        query.processAllAvailable()
    worker.stop()
    verdicts_df = verdict_log(harness.shop.verdict_queue.read()).select(
        "reason", "decided_at"
    )
    assert_same_rows(
        verdicts_df,
        [
            ("OK", timestamp_at(0)),
            ("RISK_COUNTRY", timestamp_at(1)),
            ("OK", timestamp_at(2)),
        ],
    )


@pytest.mark.parametrize("approved_only", [False, True])
def test_drain(spark, tmp_path, approved_only):
    harness = StreamHarness(spark, tmp_path, "verdict_messages")
    store = harness.shop.store
    store.set_up(None if approved_only else harness.read("stored_orders"))
    reference_sql = (
        storage_sql.DRAIN_APPROVED_ONLY
        if approved_only
        else storage_sql.VERDICT_DRAIN_STREAM
    )
    harness.run(
        lambda: Drain(
            harness.stream("verdict_messages"),
            store,
            harness.path("drain"),
            approved_only,
        )
    )
    harness.check(store.orders(), reference_sql)

    store.compact()
    replay_stream_df = stream_table(
        spark, harness.data_dir, "verdict_messages", max_files=1
    )
    Drain(replay_stream_df, store, harness.path("rerun"), approved_only).catch_up()
    harness.check(store.orders(), reference_sql)


def test_intake_appends_to_non_empty_topic(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_requests")
    topic = OrderTopic(spark, harness.path("topic"), "orders")
    topic.set_up(harness.read("order_messages"))
    initial_messages = collect_rows(topic.read())
    harness.run(
        lambda: Intake(
            harness.stream("order_requests"),
            Gateway(topic, harness.path("rejects")),
            harness.path("intake"),
        )
    )
    receipts_df = topic.receipts.read().withColumnRenamed("message_id", "request_id")
    harness.check(receipts_df, intake_sql.ORDER_DELIVERY_REPORT)
    messages = collect_rows(topic.read())
    assert (
        set(initial_messages) < set(messages)
        and len(messages) == len(initial_messages) + receipts_df.count()
    )


def test_logged_drain_resumes_mid_backlog_and_processes_new_messages(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    store = harness.shop.store
    store.set_up(harness.read("stored_orders"))

    def build_drain():
        return LoggedDrain(
            harness.stream("verdict_messages"),
            store,
            harness.path("drain"),
            write_messages=200,
        )

    harness.crash_after_each_write(build_drain)
    drain = build_drain()
    harness.check(drain.log.read(), storage_sql.DRAIN_BATCH_LOG)
    harness.check(store.orders(), storage_sql.VERDICT_DRAIN_STREAM)

    batch_count = drain.log.read().count()
    query = drain.start(wait_seconds=0.1)
    append_file(harness.data_dir, "verdict_messages", [message(9000, order_id="new")])
    query.processAllAvailable()
    drain.halt()
    assert max(collect_rows(drain.log.read())) == (
        batch_count + 1,
        1,
        9000,
        9000,
        1,
        0,
        store.orders().count(),
    )


def test_drain_flushes_pending_messages_on_stop(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "verdict_messages")
    drain = Drain(
        harness.stream("verdict_messages"), harness.shop.store, harness.path("drain")
    )
    query = drain.start(wait_seconds=86_400)
    wait_until(lambda: query.lastProgress)
    append_file(harness.data_dir, "verdict_messages", [message(1)])
    drain.stop()
    assert harness.shop.store.orders().count() == 1


@pytest.mark.parametrize("source", ["table", "queue"])
def test_resumed_stream_reads_backdated_file_once(spark, tmp_path, source):
    harness = StreamHarness(spark, tmp_path, "verdict_messages")
    queue = harness.shop.verdict_queue
    month_ago = time.time() - 30 * 86_400
    for i in (1, 2, 3):
        rows = [message(i, order_id=f"o{i}")]
        if source == "table":
            stream_df = harness.stream("verdict_messages")
            files = [append_file(harness.data_dir, "verdict_messages", rows)]
        else:
            queue.publish(frame(spark, rows, MESSAGE), f"part{i}")
            stream_df = queue.stream()
            files = list(Path(queue.path).glob(f"commit=part{i}/*/*.parquet"))
        if i == 2:
            os.utime(*files, (month_ago, month_ago))
        Drain(stream_df, harness.shop.store, harness.path("drain")).catch_up()
    assert sorted(row.order_id for row in harness.shop.store.versions().collect()) == [
        "o1",
        "o2",
        "o3",
    ]


def build_live_drain(harness):
    return LiveTotalsDrain(
        harness.stream("verdict_messages"),
        harness.shop.store,
        harness.shop.snapshots,
        harness.path("drain"),
    )


def test_live_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "verdict_messages")
    harness.shop.store.set_up(harness.read("stored_orders"))
    entries_df = (
        harness.run(lambda: build_live_drain(harness))
        .snapshots.read()
        .where(f"snapshot_name <> '{RECENT_ORDERS}'")
    )
    result_df = entries_df.select(
        "snapshot_name", entry_item().alias("item"), "total_orders", "total_revenue"
    )
    harness.check(result_df, monitors_sql.STREAM_LIVE_SNAPSHOTS)
    recent_orders_df = recent_entries(harness.shop.store.orders()).drop("snapshot_name")
    assert_same_rows(
        harness.shop.snapshots.serve(RECENT_ORDERS), collect_rows(recent_orders_df)
    )


def test_recent_orders_snapshot_refills_after_orders_are_backdated(spark, tmp_path):
    orders = [stored(f"o{i}", time=timestamp_at(i).isoformat()) for i in range(150)]
    harness = StreamHarness(spark, tmp_path, "verdict_messages", stored_orders=orders)
    harness.shop.store.set_up(harness.read("stored_orders"))
    for start, end in [(147, 150), (20, 147)]:
        backdated = [message(i, -1, order_id=f"o{i}") for i in range(start, end)]
        append_file(
            harness.data_dir,
            "verdict_messages",
            [*backdated, message(1000 - start, 500, order_id="newest")],
        )
        build_live_drain(harness).catch_up()
        order_ids = [
            row.order_id
            for row in harness.shop.snapshots.serve(RECENT_ORDERS).collect()
        ]
        assert order_ids == [
            "newest",
            *(f"o{i}" for i in range(start - 1, start - 10, -1)),
        ]


def test_live_totals_retract_overwritten_orders(spark, tmp_path):
    edge_case_orders = [
        stored("a", amount=NAN),
        stored("b", amount=1e300),
        stored("c", country="MX"),
        stored("d", amount=0.01),
    ]
    harness = StreamHarness(
        spark, tmp_path, "verdict_messages", stored_orders=edge_case_orders
    )
    harness.shop.store.set_up(harness.read("stored_orders"))
    build_live_drain(harness).catch_up()
    blocked_verdicts = [
        message(i, order_id=order_id, status="BLOCKED")
        for i, order_id in enumerate("abc")
    ]
    append_file(harness.data_dir, "verdict_messages", blocked_verdicts)
    build_live_drain(harness).catch_up()
    assert collect_rows(harness.shop.snapshots.serve(BY_COUNTRY)) == [
        ("CR", 0.01, 1, 1)
    ]


def test_dedup_state_stores_only_ids(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_events")
    orders_df = harness.stream("order_events").drop("queued_at")
    stage = harness.run(
        lambda: StreamDeduplicator(orders_df, "order_id", "seq", harness.path("first"))
    )
    harness.check(stage.rows.read(), monitors_sql.STREAM_ORDER_DEDUP)
    assert stage.seen.read().columns == ["order_id", BUCKET]
    assert stage.seen.versions().count() == stage.rows.read().count()


def test_minute_traffic(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_events")
    stage = harness.run(
        lambda: track_minute_traffic(
            harness.stream("order_events"), harness.path("traffic")
        )
    )
    harness.check(stage.read(), monitors_sql.STREAM_MINUTE_TRAFFIC)


def test_event_one_year_late_updates_its_minute_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_events")
    year_seconds = 365 * 86_400
    stage = track_minute_traffic(
        harness.stream("order_events"), harness.path("traffic")
    )
    for rows in (
        [event(1, 0, amount=0.004), event(2, year_seconds)],
        [event(3, year_seconds)],
        [event(4, 0, amount=0.004)],
    ):
        append_file(harness.data_dir, "order_events", rows)
        stage.catch_up()
    totals_df = stage.read().select("minute_start", "total_orders", "total_amount")
    assert_same_rows(
        totals_df, [(timestamp_at(0), 2, 0.01), (timestamp_at(year_seconds), 2, 20.0)]
    )


def test_sliding_window_revenue(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "verdict_messages")

    def build_deduplicator():
        sales_df = filter_approved_sales(harness.stream("verdict_messages"))
        return StreamDeduplicator(
            sales_df, "order_id", "message_id", harness.path("first")
        )

    stage = harness.run(
        build_deduplicator,
        lambda: track_sliding_revenue(
            build_deduplicator().rows.stream(), harness.path("windows")
        ),
    )
    harness.check(stage.read(), monitors_sql.STREAM_LAST_HOUR_REVENUE)


@pytest.mark.parametrize(
    "route", ["broadcast", pytest.param("salted", marks=[sliced, shuffled])]
)
def test_verdict_latency(spark, tmp_path, route):
    harness = StreamHarness(spark, tmp_path, "order_events", "verdict_messages")
    harness.tables["verdict_messages"] += harness.tables["verdict_messages"][:60]
    stage = harness.run(
        lambda: LatencyMonitor(
            harness.stream("order_events"),
            harness.stream("verdict_messages"),
            harness.path("watch"),
        )
    )
    harness.check(stage.pairs.read(), monitors_sql.STREAM_VERDICT_LATENCY)


@parametrize_slicing
def test_limit_alerts(spark, tmp_path, route):
    harness = StreamHarness(spark, tmp_path, "order_events")
    stage = harness.run(
        lambda: LimitAlerts(
            harness.stream("order_events"),
            harness.read("risk_countries"),
            harness.path("alerts"),
        )
    )
    harness.check(stage.alerts.read(), monitors_sql.STREAM_MINUTE_LIMIT_ALERTS)


def test_bursts_do_not_depend_on_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_events")
    harness.tables["order_events"].sort(key=lambda row: row[0] % 7)
    stage = harness.run(
        lambda: BurstMonitor(harness.stream("order_events"), harness.path("bursts"))
    )
    harness.check(stage.bursts(), monitors_sql.STREAM_BOT_BURSTS)


def test_rate_limiter_evicts_expired_counters(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_events")
    harness.tables["order_events"].sort(key=lambda row: (row[-1], row[0]))
    stage = harness.run(
        lambda: ExpiringRateLimiter(
            harness.stream("order_events"),
            harness.read("risk_countries"),
            harness.path("limit"),
        )
    )
    harness.check(stage.account_totals(), monitors_sql.STREAM_VELOCITY_STATE_EXPIRY)
    liveness_counts = Counter(row.is_live for row in stage.account_totals().collect())
    assert (
        0
        < stage.live_counters.read().count()
        == liveness_counts[True]
        < liveness_counts[False]
    )


def test_pipeline_end_to_end(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_requests")
    harness.shop.set_up(harness.read("risk_countries"))
    pipeline = harness.run(
        lambda: OrderPipeline(
            harness.stream("order_requests"), ShopStorage(spark, harness.shop.root)
        )
    )
    harness.shop.verify()
    totals_df = revenue_by(harness.shop.store.orders(), "country_code", "status")
    harness.check(
        totals_df.withColumnRenamed("total_revenue", "total_amount"),
        storage_sql.ORDERS_END_TO_END,
    )
    responses_df = pipeline.intake.gateway.answers()
    assert responses_df.count() == len(harness.tables["order_requests"])
    assert (
        harness.shop.verdict_queue.read().count()
        == responses_df.where("status = 'queued'").count()
    )


def test_small_batches_and_live_totals_do_not_affect_verdicts(spark, tmp_path):
    countries = ["CR", "MX", "US", "GT", "CO"]
    requests = [
        (i, timestamp_at(i), body(order_id=f"o{i}", country_code=country))
        for i, country in enumerate(countries)
    ]
    harness = StreamHarness(spark, tmp_path, order_requests=requests[::-1])
    harness.shop.set_up()
    OrderPipeline(
        harness.stream("order_requests"), harness.shop, batch_rows=3, live_totals=True
    ).catch_up()
    harness.shop.verify()
    statuses = [
        row.status for row in harness.shop.snapshots.serve(RECENT_ORDERS).collect()
    ]
    assert statuses == ["BLOCKED"] * 2 + ["APPROVED"] * 3


def test_pipeline_runs_in_background_until_stopped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "order_requests")
    harness.shop.set_up()
    pipeline = OrderPipeline(harness.stream("order_requests"), harness.shop)
    pipeline.start(wait_seconds=0.1, refresh_seconds=0.5)
    try:
        append_file(
            harness.data_dir,
            "order_requests",
            [(1, timestamp_at(0), body(order_id="early"))],
        )
        wait_until(lambda: harness.shop.snapshots.serve(BY_STATUS).count())
        pipeline.raise_if_failed()
        append_file(
            harness.data_dir,
            "order_requests",
            [(2, timestamp_at(1), body(order_id="late", country_code="PA"))],
        )
    finally:
        pipeline.stop()
    assert not spark.streams.active
    assert collect_rows(harness.shop.snapshots.serve(BY_STATUS)) == [
        ("APPROVED", 1),
        ("BLOCKED", 1),
    ]


def test_stage_failure_stops_pipeline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    StreamHarness.crashing[tmp_path] = set()
    with pytest.raises(StreamingQueryException, match="the process was lost"):
        OrderPipeline(harness.stream("order_requests"), harness.shop).run_until(Event())
    assert not spark.streams.active


def test_verify_detects_stale_snapshots(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    harness.shop.store.set_up(harness.read("stored_orders"))
    with pytest.raises(RuntimeError, match="snapshots do not match"):
        harness.shop.verify()


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
