"""Graph analysis of accounts linked by a shared order id. Such accounts can collude to bypass per-account limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime.workspace import materialize
from tillwatch.skew.graphs import find_connected_components, find_nearest_sources
from tillwatch.skew.hot_keys import salted_join, materialize_unless_small


def account_rings(orders: DataFrame) -> DataFrame:
    """Return each linked account with its ring's id (the minimum account id), account count and order count."""
    rings = find_connected_components(_order_account_edges(orders)).toDF(
        "user_id", "ring_id"
    )
    accounts = materialize(rings.join(orders.groupBy("user_id").count(), "user_id"))
    sizes = accounts.groupBy("ring_id").agg(
        F.count("*").alias("ring_accounts"), F.sum("count").alias("ring_orders")
    )
    members = salted_join(accounts, sizes, ["ring_id"], spread_by="user_id")
    return members.select("user_id", "ring_id", "ring_accounts", "ring_orders")


def distances_from_fraud(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """For each account, find the nearest account with a fraudulent order (lowest id on ties) and the hop count."""
    fraud_orders = salted_join(
        orders,
        materialize_unless_small(labels.where("is_fraud")),
        ["order_id"],
        spread_by="seq",
        how="left_semi",
    )
    distances = find_nearest_sources(
        _order_account_edges(orders), _order_account_edges(fraud_orders)
    )
    return distances.select(
        F.col("node").alias("user_id"), "hops", F.col("source").alias("nearest_source")
    )


def _order_account_edges(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("link"), F.col("user_id").alias("node")
    )
