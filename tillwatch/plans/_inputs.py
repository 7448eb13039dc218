"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.risk import allowed_orders, with_risk_flag
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.tables import read_table


def load_flagged_history(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the order history with ``is_risk``, selecting only the screening columns and ``extra_cols``."""
    orders = read_table(spark, data_dir, "order_events")
    flagged_orders = with_risk_flag(
        orders, read_table(spark, data_dir, "risk_countries")
    )
    return flagged_orders.select(
        "user_id", "is_risk", *PLACEMENT_SORT_KEYS, *extra_cols
    )


def load_allowed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history, excluding orders from risk countries."""
    return allowed_orders(
        read_table(spark, data_dir, "order_events"),
        read_table(spark, data_dir, "risk_countries"),
    )


def create_seeded_store(spark: SparkSession, data_dir: str) -> OrderStore:
    """Create an order table seeded with ``stored_orders``."""
    store = OrderStore(spark, new_scratch_path(spark, "orders"))
    store.set_up(read_table(spark, data_dir, "stored_orders"))
    return store
