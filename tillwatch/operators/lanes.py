"""Message ordering and offsets per queue partition and per message key.

A queue may be heavily skewed towards one country, so all counts are computed over slices; see ``skew.ordered_groups``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import INT, LONG, MESSAGE, TEXT, build_schema
from tillwatch.skew.hot_keys import HotKeys, materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

RESTORED_MESSAGE = build_schema(
    MESSAGE, arrival_position=LONG, restored_position=LONG, behind_micros=LONG
)
KEY_END_OFFSET = build_schema(partition_no=INT, msg_key=TEXT, msg_offset=LONG)

_PARTITION_AND_KEY = ["partition_no", "msg_key"]


def restore_sending_order(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add their 1-based positions per key, in arrival order and in send order.

    ``behind_micros`` is the lag behind the latest send time of earlier arrivals, or 0 for an in-order message. Ties
    break on ``message_id``, and null keys form their own group. Payloads are joined only for the last shuffle.
    """
    headers = materialize_unless_small(
        messages.select("message_id", "partition_no", "sent_at", "msg_key").distinct()
    )
    hot_keys = HotKeys(headers, ["msg_key"])
    arrivals = OrderedGroups.of(
        headers, ["msg_key"], ["message_id"], hot_keys
    ).before_each_row(
        earlier=PrecedingAggregate.count(), latest=PrecedingAggregate.max("sent_at")
    )
    lag_micros = F.unix_micros(F.greatest("latest", "sent_at")) - F.unix_micros(
        "sent_at"
    )
    ranked = arrivals.withColumns(
        {"arrival_position": F.col("earlier") + 1, "behind_micros": lag_micros}
    )
    key_groups = OrderedGroups.of(
        materialize_unless_small(ranked.drop("earlier", "latest")),
        ["msg_key"],
        ["sent_at", "message_id"],
        hot_keys,
    )
    payloads = messages.select("message_id", "msg_value").dropDuplicates(["message_id"])
    with_payloads = key_groups.with_rows(key_groups.rows.join(payloads, "message_id"))
    return with_payloads.numbered("restored_position").select(*RESTORED_MESSAGE.names)


def key_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the last ``msg_offset`` of each key in each partition."""
    return messages.groupBy(*_PARTITION_AND_KEY).agg(
        F.max("msg_offset").alias("msg_offset")
    )


def with_offsets(messages: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Add a contiguous ``msg_offset`` in ``message_id`` order, continuing from the queue's ``key_end_offsets``."""
    ranked = OrderedGroups.of(messages, ["partition_no"], ["message_id"]).numbered(
        "msg_offset", start=0
    )
    next_offsets = end_offsets.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("length")
    )
    # A single map with one entry per queue partition avoids a join on such a low-cardinality key.
    offset_map = next_offsets.agg(
        F.map_from_entries(F.collect_list(F.struct("partition_no", "length")))
    ).scalar()
    start_offset = F.zeroifnull(F.try_element_at(offset_map, F.col("partition_no")))
    return ranked.withColumn("msg_offset", F.col("msg_offset") + start_offset)


def with_previous_offsets(appended: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Add ``previous_offset``, the offset of the previous message with the same partition and key, or null if none.

    ``end_offsets`` holds the queue's ``key_end_offsets`` from before the messages were appended.
    """
    key_groups = OrderedGroups.of(
        appended, _PARTITION_AND_KEY, ["msg_offset"]
    ).including(end_offsets)
    return key_groups.before_each_row(
        previous_offset=PrecedingAggregate.max("msg_offset")
    ).where(F.col("message_id").isNotNull())
