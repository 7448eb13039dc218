"""Backtest alternative rules against the order history to assess a change before making it."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total
from tillwatch.functions.times import MINUTE, utc_floor
from tillwatch.operators.few_rows import with_global_aggregate
from tillwatch.operators.pace import group_accounts_with_velocity
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS, Rules, classify
from tillwatch.skew.anchored_windows import WindowRule, with_windows_by_rule
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import OrderedGroups
from tillwatch.skew.versions import earliest_per_key, latest_per_key


def limit_sweep(
    allowed_orders: DataFrame,
    window_lengths: Sequence[int],
    order_limits: Sequence[int],
) -> DataFrame:
    """Compute approved and blocked totals for each combination of window length and order limit in a single pass."""
    accounts = OrderedGroups.of(
        allowed_orders.select("user_id", "amount", *PLACEMENT_SORT_KEYS),
        ["user_id"],
        PLACEMENT_SORT_KEYS,
    )
    window_rules = {
        f"_{seconds}": WindowRule("ordered_at", seconds, in_order=True)
        for seconds in window_lengths
    }
    account_aggs = [F.count("*").alias("orders")]
    outcomes = []
    for index, (seconds, limit) in enumerate(product(window_lengths, order_limits)):
        over_limit = F.col(f"place_{seconds}") > limit
        blocked_col = f"blocked_{index}"
        amount_col = f"amount_{index}"
        account_aggs += [
            F.count_if(over_limit).alias(blocked_col),
            F.sum(F.when(over_limit, F.col("amount"))).alias(amount_col),
        ]
        outcomes.append(
            F.struct(
                F.lit(seconds).alias("window_seconds"),
                F.lit(limit).alias("order_limit"),
                F.zeroifnull(F.sum("orders") - F.sum(blocked_col)).alias(
                    "approved_orders"
                ),
                F.zeroifnull(F.sum(blocked_col)).alias("blocked_orders"),
                F.count_if(F.col(blocked_col) > 0).alias("blocked_users"),
                F.zeroifnull(total(amount_col)).alias("blocked_amount"),
            )
        )
    totals = (
        with_windows_by_rule(accounts, window_rules)
        .groupBy("user_id")
        .agg(*account_aggs)
    )
    return totals.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))


def compare_window_strategies(
    allowed_orders: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count orders by which windowing strategies block them: anchored, calendar (tumbling) and sliding.

    A calendar window is an anchored window over timestamps truncated to the minute, so all three share one sort.
    """
    accounts = group_accounts_with_velocity(
        allowed_orders.select("user_id", "amount", *PLACEMENT_SORT_KEYS),
        rules.window_seconds,
    )
    window_rules = {
        "_in_window": WindowRule("ordered_at", rules.window_seconds, in_order=True),
        "_in_minute": WindowRule(
            utc_floor("ordered_at", MINUTE), MINUTE, in_order=True
        ),
    }
    return (
        with_windows_by_rule(accounts, window_rules)
        .groupBy(
            (F.col("place_in_window") > rules.order_limit).alias("anchored_blocked"),
            (F.col("place_in_minute") > rules.order_limit).alias("calendar_blocked"),
            (F.col("pace") >= rules.order_limit).alias("sliding_blocked"),
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("user_id").alias("distinct_users"),
            total("amount").alias("total_amount"),
        )
    )


def verdicts_changed_by_resends(
    flagged_orders: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return the original orders whose status would change if later rows with the same order ID were dropped."""
    orders = flagged_orders.select(
        "order_id", "user_id", "amount", "is_risk", *PLACEMENT_SORT_KEYS
    )
    classified = classify(orders, rules).select(
        *orders.columns, F.col("status").alias("status_with_resends")
    )
    originals = materialize_unless_small(
        earliest_per_key(classified, ["order_id"], ["seq"]).where(~F.col("is_risk"))
    )
    changed = classify(originals, rules).where(
        F.col("status") != F.col("status_with_resends")
    )
    return changed.select(
        "seq",
        "order_id",
        "user_id",
        "amount",
        "status_with_resends",
        F.col("status").alias("status_without_resends"),
    )


def fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return each order's latest ``is_fraud`` label from manual review, ignoring undecided reviews."""
    decided = reviews.where(F.col("is_fraud").isNotNull())
    return latest_per_key(decided, ["order_id"], ["reviewed_at", "review_id"]).select(
        "order_id", "is_fraud"
    )


def catch_rates(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each verdict reason's fraud rate among labelled orders and its share of all known fraud."""
    per_reason = (
        verdicts.join(labels, "order_id", "left")
        .groupBy("reason")
        .agg(
            F.count("*").alias("total_orders"),
            F.count("is_fraud").alias("labelled_orders"),
            F.count_if("is_fraud").alias("fraud_orders"),
        )
    )
    return with_global_aggregate(per_reason, "all_fraud", F.sum("fraud_orders")).select(
        *per_reason.columns,
        F.try_divide("fraud_orders", "labelled_orders").alias("fraud_rate"),
        F.try_divide("fraud_orders", "all_fraud").alias("share_of_fraud"),
    )
