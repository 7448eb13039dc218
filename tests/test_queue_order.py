"""Tests for offsets, delivery receipts, replay and the batch log. All messages and failures are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    frame,
    message,
    stored,
    write_in_parts,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.routes import parametrize_slicing
from tillwatch.operators.messages import partition_of
from tillwatch.plans.storage import drain_batch_log
from tillwatch.plans.storage_sql import DRAIN_BATCH_LOG
from tillwatch.schemas import MESSAGE
from tillwatch.sources.commits import COMMIT
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.sources.topics import OrderTopic, ReplayArchive
from tillwatch.streaming.logged_drain import LoggedDrain

pytestmark = pytest.mark.side_by_side


def test_keys_are_partitioned_by_crc32(spark):
    keys = ["CR", "US", "pa", "é ", "🇽🇦"]
    key_partitions = frame(spark, [(key,) for key in keys], "key string").select(
        "key", partition_of("key")
    )
    assert_same_rows(
        key_partitions, [(key, zlib.crc32(key.encode()) % 3) for key in keys]
    )


@parametrize_slicing
def test_replay_by_key_restores_send_order_and_preserves_bytes(spark, tmp_path, route):
    sent = [(1, 9, b"\xff"), (2, 2, None), (3, 9, b""), (4, 2, b"a")]
    null_key_rows = [
        (message_id, message_id % 3, timestamp_at(seconds), None, value)
        for message_id, seconds, value in sent
    ]
    archive = ReplayArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add_queue(
            "queue",
            frame(
                spark,
                [*null_key_rows, *null_key_rows[:2], (5, 0, timestamp_at(0), "", b"b")],
                MESSAGE,
            ),
        )
    replayed = archive.replay("queue", None).select(
        "arrival_position", "msg_value", "behind_micros"
    )
    assert collect_rows(replayed) == [
        (2, None, 7_000_000),
        (4, b"a", 7_000_000),
        (1, b"\xff", 0),
        (3, b"", 0),
    ]
    assert collect_rows(
        archive.replay("queue", "").select("restored_position", "behind_micros")
    ) == [(1, 0)]


def test_failed_delivery_is_recorded_and_retry_leaves_no_offset_gap(spark, tmp_path):
    topic = OrderTopic(spark, str(tmp_path), "orders")
    assert topic.set_up(frame(spark, [message(7), message(7), message(8)], MESSAGE))
    batch = frame(spark, [message(1, order_id="new")], MESSAGE)
    with pytest.raises(Exception, match="no room"):
        topic.publish(batch, "first", F.raise_error("no room").cast("binary"))
    (failure,) = topic.failures.read().collect()
    assert (failure.message_id, failure.topic) == (
        1,
        "orders",
    ) and "no room" in failure.error
    assert topic.receipts.read().isEmpty()

    assert [topic.publish(batch, "first") for _ in range(2)] == [{0: 1}, {}]
    assert not topic.set_up(batch)
    assert_same_rows(
        topic.receipts.read(), [(1, "new", "orders", "CR", timestamp_at(0), 0, 2, 1)]
    )


@parametrize_slicing
def test_single_file_is_split_into_batches_with_bounded_writes(spark, tmp_path, route):
    ids = [
        (1, "old"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, "b"),
        (5, "c"),
        (6, "c"),
        (7, "a"),
    ]
    verdicts = [
        message(message_id, order_id=order_id) for message_id, order_id in reversed(ids)
    ]
    data_dir = write_tables(
        tmp_path / "data", verdict_messages=verdicts, stored_orders=[stored("old")]
    )
    store = OrderStore(spark, str(tmp_path / "orders"))
    store.set_up(read_table(spark, data_dir, "stored_orders"))
    stream = stream_table(spark, data_dir, "verdict_messages")
    drain = LoggedDrain(
        stream, store, str(tmp_path / "drain"), batch_messages=2, write_messages=5
    )
    drain.catch_up()
    expected_log = [
        (1, 2, 1, 2, 1, 1, 2),
        (2, 2, 2, 4, 1, 1, 3),
        (3, 2, 5, 6, 1, 0, 4),
        (4, 1, 7, 7, 0, 1, 4),
    ]
    assert_same_rows(drain.log.read(), expected_log)
    assert [
        size for _, size in sorted(store.versions().groupBy(COMMIT).count().collect())
    ] == [1, 4, 3]
    assert collect_rows(drain.quarantine.read().select("message_id")) == [(3,)]


def test_batch_log_is_independent_of_file_layout(spark, tmp_path):
    unordered_messages = [
        message(i * 37 % 130, order_id=f"o{i % 90}") for i in range(130)
    ]
    data_dir = write_in_parts(
        tmp_path, 3, verdict_messages=unordered_messages, stored_orders=[stored("o1")]
    )
    assert_matches_sql(
        drain_batch_log(spark, data_dir, write_messages=50), DRAIN_BATCH_LOG, data_dir
    )
