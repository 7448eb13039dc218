"""The fraud worker: screens the order queue and publishes a verdict for every order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import add_seconds
from tillwatch.operators.counters import (
    COUNTER,
    classify_from_counters,
    get_updated_counters,
    deserialize_counters,
    serialize_counters,
)
from tillwatch.operators.messages import (
    with_message_envelope,
    decode_orders,
    verdict_json,
)
from tillwatch.operators.risk import with_risk_flag_as_of
from tillwatch.operators.screening import Rules
from tillwatch.runtime.overlap import meanwhile
from tillwatch.runtime.workspace import materialize_at
from tillwatch.schemas import LONG, ORDER, ORDER_FIELDS, TEXT, TIME, build_schema
from tillwatch.skew.hot_keys import coalesce_if_tiny
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.logs import AppendLog, MessageQueue, Quarantine
from tillwatch.sources.risk_list import RiskList
from tillwatch.streaming.stage import Stage

STAGE_NAME = "screen"
DECISION = build_schema(
    ORDER,
    message_id=LONG,
    sent_at=TIME,
    opened_at=TIME,
    place=LONG,
    status=TEXT,
    reason=TEXT,
)


class FraudWorker(Stage):
    """Screens messages in ``message_id`` order, using the risk list as of each message's ``sent_at``.

    Each batch reads the current risk list, so edits take effect without a restart. Counters are stored in a
    keyed table rather than in per-key operator state so that a hot account can be spread across many tasks.
    Without a ``verdicts`` queue, results are written only to the ``decisions`` log.
    """

    def __init__(
        self,
        messages: DataFrame,
        risk_list: RiskList,
        verdicts: MessageQueue | None,
        path: str,
        rules: Rules = Rules(),
        batch_rows: int | None = None,
    ):
        super().__init__(messages, f"{path}/checkpoint", batch_rows)
        spark = messages.sparkSession
        self.risk_list = risk_list
        self.verdicts = verdicts
        self.rules = rules
        self.counters = KeyedTable(spark, f"{path}/counters", COUNTER, ["user_id"])
        self.decisions = AppendLog(spark, f"{path}/decisions", DECISION)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def load_counters(self, serialized_counters: DataFrame) -> bool:
        """Initialize state from serialized counters. Return False if this worker already has counters."""
        return self.counters.create(deserialize_counters(serialized_counters))

    def save_counters(self, path: str) -> DataFrame:
        """Serialize the counters to a new directory and return the written DataFrame."""
        return materialize_at(serialize_counters(self.counters.read()), path)

    def process(self, batch: DataFrame, label: str) -> None:
        if not (self.decisions.has(label) and self.quarantine.has(label)):
            with self.quarantine.sift(
                decode_orders(batch), STAGE_NAME, label
            ) as decoded:
                self._decide(
                    decoded.select("message_id", "sent_at", *ORDER_FIELDS), label
                )
        # Derive counters and verdicts from the logged decisions so they agree if the risk list changes before a retry.
        decisions = coalesce_if_tiny(self.decisions.read(label))
        with meanwhile(
            decisions.sparkSession,
            lambda: self.counters.upsert(get_updated_counters(decisions), label),
        ):
            if self.verdicts is not None:
                self.verdicts.publish(
                    with_message_envelope(decisions.drop("opened_at", "place")),
                    label,
                    verdict_json(),
                )

    def _decide(self, orders: DataFrame, label: str) -> None:
        flagged = with_risk_flag_as_of(orders, self.risk_list.lookup(), "sent_at")
        # Windows that closed before the earliest order in the batch cannot affect the result.
        cutoff = orders.select(
            add_seconds(F.min("sent_at"), -self.rules.window_seconds)
        ).scalar()
        counters = self.counters.read_for(orders, F.col("opened_at") > cutoff)
        decisions = classify_from_counters(
            flagged, counters, order=["message_id"], time="sent_at", rules=self.rules
        )
        self.decisions.append(decisions, label)
